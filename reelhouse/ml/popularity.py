"""Forecast next-day popularity for every film on the hot lists."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.analytics.hot_lists import aggregate_daily_popularity
from reelhouse.inputs import open_tables
from reelhouse.ml.features import clamp
from reelhouse.scratch import materialize

LAST_TRAINING_DAY = date(2026, 6, 20)
LOOKBACK_DAYS = (1, 3, 7, 28)

# Clamp forecasts to within a factor of e^2 of the current value, and to the range of a double.
MAX_LOG_CHANGE, _MAX_LOG = 2.0, 700.0


def forecast_next_day(
    entries_df: DataFrame,
    last_training_day: date,
    max_log_change: float = MAX_LOG_CHANGE,
) -> DataFrame:
    """Predict each film's next-day popularity for snapshots on or after ``last_training_day``.

    The model regresses the change in log popularity on its current value, its deviations from the
    film's trailing moving averages, and the weekday. No feature uses future data.
    """
    snapshot_date = F.col("snapshot_date")
    film_window = Window.partitionBy("movie_id").orderBy("day_no")
    log_popularity = F.log("popularity")
    features = {"level": log_popularity}
    for lookback in LOOKBACK_DAYS:
        moving_avg = F.avg(log_popularity).over(film_window.rangeBetween(-lookback, -1))
        features[f"above_{lookback}"] = F.coalesce(
            log_popularity - moving_avg, F.lit(0.0)
        )
    for weekday in range(1, 7):
        features[f"weekday_{weekday}"] = (F.weekday(snapshot_date) == weekday).cast(
            "double"
        )
    next_popularity = F.max("popularity").over(film_window.rangeBetween(1, 1))
    daily_df = aggregate_daily_popularity(entries_df.filter(F.col("popularity") > 0))
    indexed_df = daily_df.withColumn("day_no", F.unix_date(snapshot_date))
    history_df = materialize(
        indexed_df.withColumns({**features, "next_popularity": next_popularity})
    )

    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(history_df)
    training_df = assembled_df.filter(
        (snapshot_date < last_training_day) & F.col("next_popularity").isNotNull()
    )
    inference_df = assembled_df.filter(snapshot_date >= last_training_day)
    if training_df.isEmpty():
        scored_df = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        labelled_df = training_df.withColumn(
            "label", F.log("next_popularity") - log_popularity
        )
        scored_df = (
            LinearRegression(regParam=1e-4, solver="normal")
            .fit(labelled_df)
            .transform(inference_df)
        )
    log_change = clamp(F.col("prediction"), -max_log_change, max_log_change)
    predicted_popularity = F.exp(
        clamp(log_popularity + log_change, -_MAX_LOG, _MAX_LOG)
    )
    return scored_df.select(
        *daily_df.columns,
        "next_popularity",
        predicted_popularity.alias("predicted_popularity"),
    )


def popularity_forecast(
    spark: SparkSession,
    data_dir: str,
    last_training_day: date = LAST_TRAINING_DAY,
    max_log_change: float = MAX_LOG_CHANGE,
) -> DataFrame:
    """Return predicted and actual next-day popularity using entries from all three hot lists."""
    entries_df = open_tables(spark, data_dir).hot_lists()
    return forecast_next_day(entries_df, last_training_day, max_log_change)
