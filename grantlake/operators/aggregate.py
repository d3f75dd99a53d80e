"""Grouped aggregations shared by the reports.

All of them are ordinary ``groupBy().agg()`` plans, so Spark combines
partial results on the map side before the shuffle: a key holding a third
of the rows still sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_mode(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """Per ``keys``, the most frequent non-null ``value``; ties go to the
    smallest value; a group with only nulls gives null.

    Two aggregations: counts per (keys, value), then the best per key. The
    second runs on already-combined counts, so a hot key costs one row per
    distinct value, not one per input row.
    """
    out = out or value
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias("_b"))
    return best.select(*keys, F.col("_b.v").alias(out))


def value_counts(df: DataFrame, col: Column | str, name: str, count_name: str = "count") -> DataFrame:
    """Frequency of each value of ``col`` (nulls included as a value),
    most frequent first, then by value."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        df.groupBy(c.alias(name))
        .agg(F.count("*").alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(name).asc_nulls_first())
    )
