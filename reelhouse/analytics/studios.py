"""Studio families: communities of production companies that frequently co-produce films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import (
    get_all_films,
    has_financials,
    profit,
    rating_with_min_votes,
)
from reelhouse.functions.numbers import sum_positive
from reelhouse.inputs import open_tables
from reelhouse.operators.communities import communities
from reelhouse.operators.skew import salted_join
from reelhouse.plans import silver
from reelhouse.scratch import materialize, releases_scratch


@releases_scratch
def studio_families(movies: DataFrame) -> DataFrame:
    """Return each company with its family id (the lowest member id) and the family's metrics.

    A company with no co-productions forms a singleton family. Each film counts once per family,
    regardless of how many members produced it.
    """
    films = materialize(
        get_all_films(movies).select(
            "movie_id",
            "company_ids",
            "budget",
            "revenue",
            rating_with_min_votes().alias("rating"),
        )
    )
    company_films = films.withColumn("company_id", F.explode("company_ids")).drop(
        "company_ids"
    )
    memberships = company_films.selectExpr("movie_id AS group", "company_id AS member")
    community_labels = communities(memberships).withColumnRenamed(
        "member", "company_id"
    )
    companies = materialize(
        company_films.groupBy("company_id")
        .agg(F.count("*").alias("company_movies"))
        .join(community_labels, "company_id", "left")
        # Community labels are co-producer ids, so an isolated company's id cannot collide with one.
        .withColumn("community", F.coalesce("community", "company_id"))
    )
    member_stats = companies.groupBy("community").agg(
        F.min("company_id").alias("family_id"), F.count("*").alias("family_companies")
    )
    families = member_stats.join(
        _aggregate_community_metrics(company_films, companies), "community"
    )
    name_variants = silver.COMPANIES.rows(movies).groupBy("company_id")
    names = name_variants.agg(F.min("company_name").alias("company_name"))
    enriched = salted_join(companies, families, "community").join(names, "company_id")
    return enriched.select(
        "company_id", "company_name", "company_movies", *families.columns[1:]
    )


def _aggregate_community_metrics(
    company_films: DataFrame, companies: DataFrame
) -> DataFrame:
    labelled = salted_join(
        company_films, companies.select("company_id", "community"), "company_id"
    )
    films = labelled.select(
        "community", "movie_id", "budget", "revenue", "rating"
    ).distinct()

    def sum_if_has_financials(amount: Column) -> Column:
        return F.sum(F.when(has_financials(), amount.cast("double")))

    return films.groupBy("community").agg(
        F.count("*").alias("family_movies"),
        sum_positive("revenue").alias("family_revenue"),
        (
            sum_if_has_financials(profit()) / sum_if_has_financials(F.col("budget"))
        ).alias("family_roi"),
        F.avg("rating").alias("family_rating"),
    )


def studio_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report production companies by co-production community, with each community's metrics."""
    return studio_families(open_tables(spark, data_dir).read("raw_movies"))
