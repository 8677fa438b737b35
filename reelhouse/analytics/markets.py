"""Country and regional reports on other-language production growth and co-production partners."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_all_films, get_unique_films
from reelhouse.functions.lists import distinct_values
from reelhouse.inputs import open_tables
from reelhouse.operators.ranking import top_n_per_group
from reelhouse.plans import gold
from reelhouse.plans.marts import is_other_language
from reelhouse.scratch import materialize

# Regions tracked by the dashboard, mapped to the ISO 3166-1 codes of their countries and
# territories. Membership follows the United Nations' statistical regions.
REGIONS = {
    "Africa": """
        AO BF BI BJ BW CD CF CG CI CM CV DJ DZ EG EH ER ET GA GH GM GN GQ GW IO KE KM LR LS LY MA
        MG ML MR MU MW MZ NA NE NG RE RW SC SD SH SL SN SO SS ST SZ TD TF TG TN TZ UG YT ZA ZM ZW
    """.split(),
    "Asia": """
        AE AF AM AZ BD BH BN BT CN CY GE HK ID IL IN IQ IR JO JP KG KH KP KR KW KZ LA LB LK MM MN
        MO MV MY NP OM PH PK PS QA SA SG SY TH TJ TL TM TR TW UZ VN YE
    """.split(),
    "South America": "AR BO BR BV CL CO EC FK GF GS GY PE PY SR UY VE".split(),
}
ELSEWHERE, WORLD = "Elsewhere", "World"


def compute_yearly_growth(country_years: DataFrame) -> DataFrame:
    """Compute year-over-year growth for each row of the country performance table."""
    growth_cols = _yoy_growth_columns("country_name", "non_us_pt_movies")
    return country_years.select(
        "country_name", "release_year", "non_us_pt_movies", *growth_cols
    )


def compute_regional_growth(
    films: DataFrame, regions: Mapping[str, Sequence[str]] = REGIONS
) -> DataFrame:
    """Compute each region's yearly other-language film count, growth and share of the world total.

    A co-production counts once in each of its regions, so the shares can add up to more than 1.
    """
    film_codes = distinct_values("country_codes")
    region_codes = {
        name: F.split(F.lit(" ".join(codes)), " ") for name, codes in regions.items()
    }
    unmapped_codes = F.array_except(film_codes, F.concat(*region_codes.values()))
    film_regions = F.array(
        *(
            F.when(F.arrays_overlap(film_codes, codes), name)
            for name, codes in region_codes.items()
        ),
        F.when(F.array_size(unmapped_codes) > 0, ELSEWHERE),
        F.lit(WORLD),
    )
    yearly_counts = (
        films.withColumn("region", F.explode(F.array_compact(film_regions)))
        .groupBy("region", F.year("release_date").cast("bigint").alias("release_year"))
        .agg(
            F.count("*").alias("total_movies"),
            F.count_if(is_other_language()).alias("other_language_movies"),
        )
    )
    world_total = F.max("other_language_movies").over(
        Window.partitionBy("release_year")
    )
    share = F.try_divide("other_language_movies", world_total).alias("world_share")
    return yearly_counts.select(
        "*", *_yoy_growth_columns("region", "other_language_movies"), share
    )


def _yoy_growth_columns(partition_col: str, count_col: str) -> list[Column]:
    """Return year-over-year growth columns, treating a missing previous calendar year as 0."""
    previous_year_window = (
        Window.partitionBy(partition_col).orderBy("release_year").rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(F.sum(count_col).over(previous_year_window), F.lit(0))
    increase = F.col(count_col) - previous_count
    return [
        previous_count.alias("previous_movies"),
        increase.alias("increase"),
        F.try_divide(increase, previous_count).alias("growth_rate"),
    ]


def rank_countries(films: DataFrame) -> DataFrame:
    """Rank countries by film count, with fractional counts and their top co-production partners.

    Fractional counts split co-productions evenly. Films are pre-aggregated by country set, so
    partners are exploded once per distinct set rather than once per film.
    """
    countries = F.array_sort(distinct_values("country_codes")).alias("countries")
    country_sets = materialize(
        films.groupBy(countries).agg(F.count("*").alias("films"))
    )
    exploded = country_sets.select("*", F.explode("countries").alias("country_iso"))
    num_countries = F.array_size("countries")
    totals = exploded.groupBy("country_iso").agg(
        F.sum("films").alias("total_movies"),
        F.sum(F.when(num_countries > 1, F.col("films")).otherwise(0)).alias(
            "coproductions"
        ),
        F.sum(F.col("films") / num_countries).alias("fractional_movies"),
    )
    partner = F.explode(F.array_remove("countries", F.col("country_iso")))
    partner_counts = (
        exploded.withColumn("top_partner", partner)
        .groupBy("country_iso", "top_partner")
        .agg(F.sum("films").alias("partner_movies"))
    )
    order = [F.desc("partner_movies"), "top_partner"]
    top_partners = top_n_per_group(
        partner_counts, ["country_iso"], order, 1, "place"
    ).drop("place")
    # At most sqrt(2n) distinct totals can sum to n, so a single-partition window is safe.
    preceding_window = Window.orderBy(F.desc("total_movies")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = totals.groupBy("total_movies").count().withColumn("country_rank", rank)
    ranked = totals.join(ranks, "total_movies").select(*totals.columns, "country_rank")
    return ranked.join(top_partners, "country_iso", "left").fillna(
        {"partner_movies": 0}
    )


def language_growth_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly growth per country of films in neither English nor Portuguese."""
    return compute_yearly_growth(
        gold.build_from_bronze(gold.COUNTRY_PERFORMANCE, open_tables(spark, data_dir))
    )


def regional_growth_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly growth per region of films in neither English nor Portuguese."""
    films = get_all_films(open_tables(spark, data_dir).read("raw_movies"))
    return compute_regional_growth(films.dropna(subset="release_date"))


def top_producing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries ranked by films produced, with their top co-production partners."""
    return rank_countries(
        get_unique_films(open_tables(spark, data_dir).read("raw_movies"))
    )
