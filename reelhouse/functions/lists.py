"""Helpers for arrays of structs, such as a film's genres or cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.labels import DIRECTOR_JOB


def entry_count(array_col: str) -> Column:
    """Return the array size, or 0 if the array is null. Only the nested ``id`` field is read."""
    return F.coalesce(F.array_size(f"{array_col}.id"), F.lit(0)).cast("bigint")


def distinct_values(array_col: Column | str) -> Column:
    """Return the distinct non-null elements of an array, treating a null array as empty."""
    return F.array_distinct(F.array_compact(F.coalesce(array_col, F.array())))


def director_values(crew_col: str, field: str) -> Column:
    """Extract ``field`` from each director entry in the crew array."""
    jobs = F.arrays_zip(
        F.col(f"{crew_col}.job").alias("job"),
        F.col(f"{crew_col}.{field}").alias("value"),
    )
    return F.filter(jobs, lambda entry: entry["job"] == DIRECTOR_JOB)["value"]


def concat_distinct_names(name_col: Column | str) -> Column:
    """Aggregate a group's distinct non-null names into a sorted, pipe-delimited string."""
    return F.array_join(F.sort_array(F.collect_set(name_col)), "|")
