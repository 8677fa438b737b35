"""K-means segmentation of films by budget, revenue, vote count and rating."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics.films import (
    has_financials,
    rating_with_min_votes,
    get_unique_films,
)
from reelhouse.inputs import open_tables
from reelhouse.scratch import materialize

CLUSTERING_FEATURES = ("budget", "revenue", "vote_count", "vote_average")


def segment_films(films: DataFrame, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Run k-means on the films with known financials and a valid rating backed by enough votes.

    Budget, revenue and vote count are log-transformed, and every feature is standardised so that
    none dominates. Each segment's id is its smallest film id.
    """
    eligible = films.filter(has_financials() & rating_with_min_votes().between(0, 10))
    log_features = (F.log(name).alias(name) for name in CLUSTERING_FEATURES[:-1])
    features = materialize(eligible.select("movie_id", *log_features, "vote_average"))
    feature_stats = features.agg(
        *(
            F.struct(
                F.avg(name), F.when(F.max(name) > F.min(name), F.stddev_pop(name))
            ).alias(name)
            for name in CLUSTERING_FEATURES
        )
    ).first()
    scaled_cols = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(CLUSTERING_FEATURES, feature_stats, strict=True)
    }
    if any(stddev for _, stddev in feature_stats):
        assembler = VectorAssembler(
            inputCols=list(CLUSTERING_FEATURES), outputCol="features"
        )
        vectors = assembler.transform(features.withColumns(scaled_cols))
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors)
        predictions = model.transform(vectors)
    else:
        predictions = features.withColumn("prediction", F.lit(0))
    segment_sizes = predictions.groupBy("prediction").agg(
        F.min("movie_id").alias("segment_id"), F.count("*").alias("segment_size")
    )
    # Safe to broadcast: there is only one row per segment.
    segmented = predictions.join(F.broadcast(segment_sizes), "prediction")
    return segmented.select("movie_id", "segment_id", "segment_size")


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films grouped into at most eight segments, such as blockbusters, sleeper hits and flops."""
    return segment_films(
        get_unique_films(open_tables(spark, data_dir).read("raw_movies"))
    )
