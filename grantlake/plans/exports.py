"""Named tables for spreadsheet and statistics users, with a dictionary of their columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.frames import infer_numeric, stack
from grantlake.plans.quality import candidate_key_report, profile_nulls
from grantlake.sources.files import write_tables
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import read_table

EXPORTED = ["api_awards", "patent_assignees", "icorps_coded", "smallbiz_coded", "scorecard"]
DICTIONARY = "data_dictionary"


def describe_columns(df: DataFrame) -> DataFrame:
    """Per column: ``type`` (number, text, date or timestamp), ``rows``,
    ``missing`` values and ``distinct_values`` other than null."""
    kind = F.col("type")
    found = profile_nulls(df, df.columns).join(candidate_key_report(df).select("column", "distinct"), "column")
    return found.select(
        F.col("column").alias("column_name"),
        F.when(kind == "string", "text").when(kind.isin("date", "timestamp"), kind).otherwise("number").alias("type"),
        "rows",
        F.col("nulls").alias("missing"),
        (F.col("distinct") - (F.col("nulls") > 0).cast("bigint")).alias("distinct_values"),
    )


def export_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table under its name below ``out_dir``, text columns of
    numbers as numbers, in files that spreadsheet tools can hold. The
    dictionary of all columns, taken from the files, is written beside them
    and returned."""
    paths = write_tables({name: infer_numeric(df) for name, df in tables.items()}, out_dir)
    spark = next(iter(tables.values())).sparkSession
    columns = stack([describe_columns(spark.read.parquet(path)).select(F.lit(name).alias("table_name"), "*") for name, path in paths.items()])
    target = os.path.join(out_dir, DICTIONARY)
    columns.coalesce(1).write.parquet(target)
    return spark.read.parquet(target)


def typed_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed, the patents, the coded sheets and the college catalogue with their data dictionary."""
    return export_tables({name: read_table(spark, data_dir, name) for name in EXPORTED}, job_dir(spark, "tables"))
