"""Graph analytics on the actor co-star network."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import roles
from reelhouse.inputs import open_tables
from reelhouse.operators import graph
from reelhouse.operators.similarity import similar_groups
from reelhouse.operators.skew import salted_join
from reelhouse.scratch import materialize


def build_cast_memberships(credits: DataFrame) -> DataFrame:
    """Return film-actor edges as (group, member) rows, materialized for reuse across passes."""
    return materialize(roles(credits).toDF("group", "member"))


def find_actor_components(credits: DataFrame) -> DataFrame:
    """Return each actor's connected component, with its actor and film counts."""
    memberships = build_cast_memberships(credits)
    # A film's whole cast is in one component, so count the film once via a representative actor.
    representatives = memberships.groupBy("group").agg(F.min("member").alias("member"))
    film_counts = representatives.groupBy("member").agg(F.count("*").alias("films"))
    actors = materialize(
        graph.connected_components(memberships).join(film_counts, "member", "left")
    )
    component_stats = actors.groupBy("component").agg(
        F.min("member").alias("circle_id"),
        F.count("*").alias("circle_actors"),
        F.sum("films").alias("circle_movies"),
    )
    actor_components = actors.select(F.col("member").alias("actor_id"), "component")
    return salted_join(actor_components, component_stats, "component").drop("component")


def compute_degrees_of_separation(credits: DataFrame) -> DataFrame:
    """Return each actor's distance from the actor with the most films, or null if unreachable."""
    memberships = build_cast_memberships(credits)
    actors = memberships.groupBy("member").count()
    source_actor = actors.orderBy(F.desc("count"), "member").limit(1)
    distances = actors.join(
        graph.distances(memberships, source_actor), "member", "left"
    )
    return distances.selectExpr("member AS actor_id", "distance", "via AS via_movie_id")


def compute_actor_pagerank(credits: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each actor's PageRank over shared films. The scores sum to 1."""
    scores = graph.influence(build_cast_memberships(credits), iterations)
    return scores.selectExpr(
        "member AS actor_id", "groups AS movie_count", "score AS influence"
    )


def find_similar_casts(
    credits: DataFrame, threshold: Fraction = Fraction(1, 2), min_actors: int = 5
) -> DataFrame:
    """Return all film pairs whose casts have a Jaccard similarity of at least ``threshold``."""
    pairs = similar_groups(build_cast_memberships(credits), threshold, min_actors)
    return pairs.toDF("movie_a", "movie_b", "shared_actors", "similarity")


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connected components of actors, separating the main network from isolated groups."""
    return find_actor_components(open_tables(spark, data_dir).read("raw_credits"))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the degrees of separation between every actor and the most prolific one."""
    return compute_degrees_of_separation(
        open_tables(spark, data_dir).read("raw_credits")
    )


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actor influence, measured by PageRank rather than credit count."""
    return compute_actor_pagerank(open_tables(spark, data_dir).read("raw_credits"))


def similar_movies_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report films that share most of their cast, such as sequels and ensemble works."""
    return find_similar_casts(open_tables(spark, data_dir).read("raw_credits"))
