"""Delimited-text sources and sinks.

Sheets arrive as headered CSV with long free-text cells that may hold
quoted line breaks, so they are read with a declared schema and multi-line
parsing. Results leave as CSV under a run-stamped folder, or as one dataset
per named table, with a cap on rows per file for tools that cannot open
larger sheets.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Rows per output file: one below the row limit of common spreadsheet tools.
SHEET_ROW_LIMIT = 1_048_575


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A headered CSV file or folder read with ``schema``; quoted cells may
    hold line breaks and doubled quotes."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, out_dir: str, stamp: str | None = None) -> str:
    """Write ``df`` as headered CSV below ``out_dir/run=<stamp>/`` (the
    current time when no stamp is given) and return that folder. Values are
    written as they are, spaces included."""
    stamp = stamp or dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    target = os.path.join(out_dir, f"run={stamp}")
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(target)
    )
    return target


def write_tables(
    tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet", max_rows_per_file: int = SHEET_ROW_LIMIT
) -> dict[str, str]:
    """Write each named table to ``out_dir/<name>`` in ``fmt`` with at most
    ``max_rows_per_file`` rows per file; returns the folder of each."""
    paths = {}
    for name, df in tables.items():
        target = os.path.join(out_dir, name)
        writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file)
        if fmt == "csv":
            writer = writer.options(
                header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
            )
        writer.format(fmt).save(target)
        paths[name] = target
    return paths
