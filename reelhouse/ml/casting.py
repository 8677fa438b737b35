"""Recommend actors a director has not yet worked with, based on the collaboration graph.

Scores are short random-walk probabilities: director's film -> actor -> another film -> co-star.
A second walk goes through the film's countries to their most prolific actors, which helps for
directors with few films. Each film and person propagates a fixed-width vector of its top
candidates, so no step needs to generate all pairs of people in a film.

Each vector is shuffled as a single row with parallel ``candidates`` and ``scores`` arrays, and is
exploded only in the task that aggregates it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.analytics.films import get_film_directors, roles
from reelhouse.inputs import open_tables
from reelhouse.operators.ranking import add_row_numbers, top_n_per_group
from reelhouse.operators.skew import SHARDS, HotKeys, fan_out_join, salted_join
from reelhouse.plans import silver
from reelhouse.scratch import materialize, materialize_counted, releases_scratch

_PAIR_KEY = ["director_id", "actor_id"]
_RANKS_PER_ROW = 1_000

# Target number of vector entries per task, small enough to aggregate in memory.
_ENTRIES_PER_TASK = 1_500_000

# Sentinel score that excludes an actor: the sum stays -inf regardless of other contributions.
_EXCLUDED_SCORE_SQL = "double('-inf')"


@releases_scratch
def suggest_actors(
    credits: DataFrame,
    movies: DataFrame,
    count: int = 10,
    width: int = 32,
    country_weight: float = 3.0,
) -> DataFrame:
    """Return the top ``count`` actors by ``score`` per director, excluding past collaborators.

    ``width`` is the vector length, and ``country_weight`` weights the country walk relative to the
    co-star walk. Lists that are too short are backfilled with the most prolific actors at score 0.
    """
    cast, role_count = materialize_counted(roles(credits))
    cast_sizes_df = materialize(
        cast.groupBy("movie_id").agg(F.count("*").alias("size"))
    )
    film_counts_df = materialize(
        cast.groupBy("actor_id").agg(F.count("*").alias("films"))
    )
    director_films_df = salted_join(
        materialize(get_film_directors(credits)), cast_sizes_df, "movie_id", "left"
    )
    director_films_df, director_film_count = materialize_counted(
        director_films_df.fillna({"size": 0})
    )

    # After the vectors' own exclusions, filtering can only remove the director and cast members
    # beyond the vector width. This bounds the number of candidates needed per director.
    depth = (F.sum(F.greatest(F.col("size") - width, F.lit(0))) + 1 + count).alias(
        "depth"
    )
    hot_directors = HotKeys.find(
        director_films_df, "director_id", at_most=director_film_count
    )
    seeds_df = hot_directors.join(
        director_films_df.drop("size"),
        director_films_df.groupBy("director_id").agg(depth),
    )
    seeds_df = materialize(seeds_df)

    hot_films = HotKeys.find(seeds_df, "movie_id", at_most=director_film_count)
    vectors_df = hot_films.replicate(
        _costar_vectors(cast, cast_sizes_df, film_counts_df, width, role_count * width)
    )
    # Shuffle the directors to the partitions that build the vectors, so vectors are not reshuffled.
    costar_vectors_df = (
        hot_films.spread(seeds_df).hint("merge").join(vectors_df, hot_films.join_key)
    )
    costar_vectors_df = costar_vectors_df.drop(*hot_films.join_key)
    country_vectors_df = _country_vectors(seeds_df, cast, movies, width)
    weighted_vectors_df = costar_vectors_df.withColumn("share", F.lit(1.0)).unionByName(
        country_vectors_df.withColumn("share", F.col("share") * country_weight)
    )
    # Most films contribute two vectors: one for co-stars and one for their country.
    scores_df = materialize(
        _generate_candidates(
            weighted_vectors_df, hot_directors, 2 * director_film_count * width
        )
    )
    eligible_df = _exclude_past_collaborators(
        scores_df, director_films_df.filter(F.col("size") > width), cast
    )
    suggestions_df = _rank_suggestions(eligible_df.withColumn("place", F.lit(0)), count)
    suggestions_df = _backfill_with_popular_actors(
        materialize(suggestions_df), director_films_df, cast, film_counts_df, count
    )
    return suggestions_df.select("director_id", "suggestion_rank", "actor_id", "score")


def _costar_vectors(
    cast: DataFrame,
    cast_sizes_df: DataFrame,
    film_counts_df: DataFrame,
    width: int,
    entries: int,
) -> DataFrame:
    """Build a vector per film of its cast's highest-scoring co-stars who are not in the film.

    The vector also marks up to ``width`` of the film's own actors as excluded, which usually
    covers the whole cast.
    """
    hot_films, hot_actors = (
        HotKeys.find(cast, key) for key in ("movie_id", "actor_id")
    )
    roles_df = materialize(
        hot_actors.join(hot_films.join(cast, cast_sizes_df), film_counts_df)
    )
    top_actors_df = top_n_per_group(
        roles_df, ["movie_id"], [F.desc("films"), "actor_id"], width, "place"
    )
    film_scores_df = top_actors_df.selectExpr(
        "movie_id", "actor_id AS candidate", "1 / size AS score"
    )

    def build_actor_vectors(scores_df: DataFrame) -> DataFrame:
        eligible_df = scores_df.filter(f"score > {_EXCLUDED_SCORE_SQL}")
        return _collect_score_vectors(
            _top_k_by_score(eligible_df, ["actor_id"], width), "actor_id"
        )

    def build_film_vectors(scores_df: DataFrame) -> DataFrame:
        flagged_df = scores_df.withColumn(
            "own", F.expr(f"score = {_EXCLUDED_SCORE_SQL}")
        )
        return _collect_score_vectors(
            _top_k_by_score(flagged_df, ["movie_id", "own"], width), "movie_id"
        )

    actor_messages_df = _propagate_excluding_self(
        hot_films.join(roles_df, _collect_score_vectors(film_scores_df, "movie_id")),
        "actor_id",
        "films",
    )
    actor_vectors_df = reduce(
        DataFrame.union,
        map(
            build_actor_vectors,
            _aggregate_scores(actor_messages_df, hot_actors, entries),
        ),
    )
    film_messages_df = _propagate_excluding_self(
        hot_actors.join(roles_df, actor_vectors_df, "left"), "movie_id", "size"
    )
    return reduce(
        DataFrame.union,
        map(
            build_film_vectors, _aggregate_scores(film_messages_df, hot_films, entries)
        ),
    )


def _country_vectors(
    seeds_df: DataFrame, cast: DataFrame, movies: DataFrame, width: int
) -> DataFrame:
    """Build a vector of the top actors by share of roles for each country of each seed film."""
    countries_df = (
        silver.COUNTRIES.rows(movies).select("movie_id", "country_iso").dropna()
    )
    # collect_set is safe here because the number of countries is bounded.
    country_sets_df = countries_df.groupBy("movie_id").agg(
        F.collect_set("country_iso").alias("all")
    )
    film_countries_df = materialize(
        country_sets_df.selectExpr("movie_id", "size(all) n", "explode(all) country")
    )
    role_counts_df = (
        salted_join(cast, film_countries_df, "movie_id")
        .groupBy("country", "actor_id")
        .count()
    )
    totals_df = role_counts_df.groupBy("country").agg(F.sum("count").alias("roles"))
    top_actors_df = _top_k_by_score(
        role_counts_df.toDF("country", "candidate", "score"), ["country"], width
    )
    role_shares_df = top_actors_df.join(totals_df, "country").withColumn(
        "score", F.expr("score / roles")
    )
    director_countries_df = materialize(
        salted_join(seeds_df, film_countries_df, "movie_id").drop("movie_id")
    )
    vectors_df = salted_join(
        director_countries_df,
        materialize(_collect_score_vectors(role_shares_df, "country")),
        "country",
    )
    return vectors_df.withColumn("share", 1 / F.col("n")).drop("country", "n")


def _generate_candidates(
    vectors_df: DataFrame, hot_directors: HotKeys, entries: int
) -> DataFrame:
    """Return the top ``depth`` candidates per director, or all candidates for hot-key directors."""
    non_hot_df, *hot_dfs = (
        df.filter(f"score > {_EXCLUDED_SCORE_SQL}").selectExpr(
            "director_id", "candidate AS actor_id", "round(score, 12) AS score", "depth"
        )
        for df in _aggregate_scores(vectors_df, hot_directors, entries, "depth")
    )
    rank_window = Window.partitionBy("director_id").orderBy(F.desc("score"), "actor_id")
    top_candidates_df = non_hot_df.withColumn(
        "nth", F.row_number().over(rank_window)
    ).filter("nth <= depth")
    return reduce(
        DataFrame.union,
        (df.select(*_PAIR_KEY, "score") for df in (top_candidates_df, *hot_dfs)),
    )


def _propagate_excluding_self(
    roles_df: DataFrame, key_column: str, choices: str
) -> DataFrame:
    """Propagate each role's vector to ``key_column``, marking the role's own actor as excluded.

    Each vector is weighted by the inverse of the node degree in the ``choices`` column.
    """
    return roles_df.selectExpr(
        key_column,
        "concat(array(actor_id), coalesce(candidates, array())) AS candidates",
        f"concat(array({_EXCLUDED_SCORE_SQL}), coalesce(scores, array())) AS scores",
        f"1 / {choices} AS share",
    )


def _aggregate_scores(
    vectors_df: DataFrame, hot: HotKeys, entries: int, *extra_columns: str
) -> list[DataFrame]:
    """Sum each key's vectors, weighted by ``share``, into a ``score`` per ``candidate``.

    The first DataFrame keeps all candidates of a key in one partition for ranking. Any ``hot``
    keys go in a second DataFrame, distributed across all partitions. Shuffle size underestimates
    the work, so the partition count is derived from the expected number of ``entries``.
    """
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * max(
        1, math.ceil(entries / _ENTRIES_PER_TASK / parallelism)
    )
    if hot.table is None:
        split_dfs = [vectors_df.repartition(num_partitions, *hot.key)]
    else:
        with_shards_df = hot.with_shards(vectors_df)
        is_hot = F.col(SHARDS) > 1
        split_dfs = [
            with_shards_df.filter(~is_hot).repartition(num_partitions, *hot.key),
            with_shards_df.filter(is_hot),
        ]
    return [
        df.selectExpr("*", "posexplode(candidates) AS (entry, candidate)")
        .groupBy(*hot.key, *extra_columns, "candidate")
        .agg(F.expr("sum(scores[entry] * share) AS score"))
        for df in split_dfs
    ]


def _collect_score_vectors(scores_df: DataFrame, key_column: str) -> DataFrame:
    """Collect each key's candidates and scores into one vector. Expects few rows per key."""
    vectors_df = scores_df.groupBy(key_column).agg(
        F.collect_list(F.struct("candidate", "score")).alias("all")
    )
    return vectors_df.selectExpr(
        key_column, "all.candidate AS candidates", "all.score AS scores"
    )


def _top_k_by_score(
    scores_df: DataFrame, group_columns: list[str], width: int
) -> DataFrame:
    """Return the ``width`` highest-scoring candidates per group.

    Scores are compared in single precision so that summation order does not affect tie-breaking.
    """
    order_by = [F.col("score").cast("float").desc(), "candidate"]
    return top_n_per_group(scores_df, group_columns, order_by, width, "place").drop(
        "place"
    )


def _exclude_past_collaborators(
    pairs_df: DataFrame, director_films_df: DataFrame, cast: DataFrame
) -> DataFrame:
    """Drop self-pairs and pairs that already share a film from the materialized ``pairs_df``.

    For each of a director's films, the join expands either the cast or the director's candidates,
    whichever is smaller. The cost of a very large cast is thus bounded by the candidate count.
    """
    candidate_counts_df = pairs_df.groupBy("director_id").agg(
        F.count("*").alias("offers")
    )
    films_df = materialize(
        salted_join(director_films_df, candidate_counts_df, "director_id")
    )
    cast_pairs_df = fan_out_join(films_df.filter("size <= offers"), cast, "movie_id")
    candidate_pairs_df = fan_out_join(
        films_df.filter("size > offers"), pairs_df.select(*_PAIR_KEY), "director_id"
    )
    matched_pairs_df = candidate_pairs_df.join(
        cast, ["movie_id", "actor_id"], "left_semi"
    )
    collaborators_df = cast_pairs_df.select(*_PAIR_KEY).union(
        matched_pairs_df.select(*_PAIR_KEY)
    )
    return pairs_df.filter("director_id != actor_id").join(
        collaborators_df, _PAIR_KEY, "left_anti"
    )


def _rank_suggestions(candidates_df: DataFrame, count: int) -> DataFrame:
    order_by = [F.desc("score"), "place", "actor_id"]
    return top_n_per_group(
        candidates_df, ["director_id"], order_by, count, "suggestion_rank"
    )


def _backfill_with_popular_actors(
    chosen: DataFrame,
    director_films_df: DataFrame,
    cast: DataFrame,
    film_counts_df: DataFrame,
    count: int,
) -> DataFrame:
    """Backfill lists shorter than ``count`` from a global ranking of actors by film count.

    Each iteration searches deeper into the ranking. The cast of a director's largest film is
    filtered out once for all directors of that film.
    """
    order_by = [F.desc("films"), "actor_id"]
    ranking_df, actor_count = materialize_counted(
        add_row_numbers(film_counts_df, [], order_by, "place")
    )
    largest_films_df = top_n_per_group(
        director_films_df, ["director_id"], [F.desc("size"), "movie_id"], 1, "n"
    )
    depth = 0
    while depth < actor_count:
        complete_df = chosen.filter(F.col("suggestion_rank") == count)
        incomplete_df, incomplete_count = materialize_counted(
            largest_films_df.join(complete_df, "director_id", "left_anti")
        )
        if not incomplete_count:
            break
        depth = 8 * (depth or count)
        max_rank = F.least(F.col("size") + depth, F.lit(actor_count)).alias("last")
        film_ranks_df = (
            incomplete_df.select("movie_id", max_rank)
            .distinct()
            .selectExpr("*", f"explode(sequence(1, last, {_RANKS_PER_ROW})) AS first")
            .selectExpr(
                "movie_id",
                f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS place",
            )
        )
        non_cast_df = salted_join(film_ranks_df, ranking_df, "place").join(
            cast, cast.columns, "left_anti"
        )
        non_cast_df = top_n_per_group(
            non_cast_df, ["movie_id"], ["place"], depth, "nth"
        )
        candidates_df = salted_join(incomplete_df, non_cast_df, "movie_id").selectExpr(
            *_PAIR_KEY, "0D AS score", "place"
        )
        eligible_df = _exclude_past_collaborators(
            materialize(candidates_df.join(chosen, _PAIR_KEY, "left_anti")),
            director_films_df,
            cast,
        )
        chosen = materialize(
            _rank_suggestions(
                chosen.drop("suggestion_rank").unionByName(eligible_df), count
            )
        )
    return chosen


def casting_suggestions(
    spark: SparkSession, data_dir: str, width: int = 32
) -> DataFrame:
    """Recommend ten actors per director based on their collaborators and production countries."""
    tables = open_tables(spark, data_dir)
    return suggest_actors(
        tables.read("raw_credits"), tables.read("raw_movies"), width=width
    )
