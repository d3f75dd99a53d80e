"""Joins of fact rows to small lookup sheets.

A lookup is first reduced to one row per join key (the sheets repeat keys),
then joined without a hint: adaptive execution broadcasts it if its size in
bytes allows. No lookup is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def one_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``values`` (compared
    in order, nulls lowest)."""
    best = F.max(F.struct(*[F.col(v) for v in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def is_member(df: DataFrame, value: Column, members: DataFrame, member_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``value`` equals some ``member_col`` value of
    ``members`` (null is false). A left semi-style join against the distinct
    members, so the fact rows are never multiplied."""
    distinct = members.select(F.col(member_col).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    distinct = distinct.withColumn("_hit", F.lit(True))
    out = df.withColumn("_v", value).join(distinct, F.col("_v") == F.col("_m"), "left")
    return out.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_v", "_m", "_hit")
