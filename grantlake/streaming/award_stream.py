"""Continuous ingest of landing archive members.

``run_award_stream`` reads members as a file stream with a declared schema,
parses each micro-batch in place and appends it to the award table by year,
and what is malformed to a quarantine table. Structured Streaming replays a
batch id with the same data after a failure; each batch overwrites its own
partitions only, so a restart never duplicates rows. ``stream_award_table``
reads the latest landing of each member path, exactly the batch ingest's
award table.

``run_institution_totals`` keeps the winning document of each award id in
Spark's state store (``applyInPandasWithState``). When a later archive year
or a later landing wins, the old version's share is taken back and the new
one's added, so summing the emitted deltas per institution gives running
totals in which nothing is counted twice, in whatever order documents come.
State and offsets live in the checkpoint folder, so a restarted query resumes
where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grantlake.functions.columns import archive_year, to_money
from grantlake.plans.institutions import institution_key
from grantlake.sources.award_xml import award_columns, parse_documents
from grantlake.sources.landing import keep_first
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import SCHEMAS, read_table, table_path

STREAM_COLUMNS = [
    "member_path", "archive", "landed_at", "Year", "status", "AwardID", "AwardTitle", "AwardAmount",
    "Institution_Name", "Institution_OrgUEINum",
]
LANDING_SCHEMA = (
    "member_path string, archive string, landed_at timestamp, status string, AwardID string, AwardTitle string, "
    "AwardAmount string, Institution_Name string, Institution_OrgUEINum string, Year int, batch long"
)


def member_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archive members landing as Parquet files named like ``pattern`` in
    ``folder``, as a stream with the declared member schema."""
    reader = spark.readStream.schema(SCHEMAS["award_docs"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder and file-name pattern that stream the landed ``award_docs``
    table. The table is one file or a folder of files with any names, and a
    stream accepts only folders."""
    table = table_path(data_dir, "award_docs")
    name = os.path.basename(table)
    files = read_table(spark, data_dir, "award_docs").inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}") and not files[0].endswith(f"/{name}/{name}"):
        return data_dir, name
    return table, "*"


def parsed_members(members: DataFrame) -> DataFrame:
    """Each landed member parsed, with its archive year and status."""
    fields = STREAM_COLUMNS[5:]
    parsed = award_columns(parse_documents(members.withColumn("Year", archive_year("archive")), fields=fields), fields)
    return parsed.select(*STREAM_COLUMNS)


def _append(batch: DataFrame, batch_id: int, table: str, *by: str) -> None:
    """Append one batch to ``table``; writing it again replaces it."""
    rows = batch.withColumn("batch", F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch").parquet(table)


def run_award_stream(
    spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> None:
    """Ingest every member file available in ``folder`` into the tables
    ``awards`` (by year) and ``quarantine`` below ``out_dir`` (checkpoint in
    ``out_dir/_checkpoint``) and stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        good = F.col("status") == "ok"
        _append(batch.where(good), batch_id, os.path.join(out_dir, "awards"), "Year")
        _append(batch.where(~good), batch_id, os.path.join(out_dir, "quarantine"))

    stream = parsed_members(member_stream(spark, folder, pattern, max_files_per_trigger))
    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_landings(spark: SparkSession, out_dir: str) -> DataFrame:
    read = lambda name: spark.read.schema(LANDING_SCHEMA).parquet(os.path.join(out_dir, name)).drop("batch")
    landings = read("awards").unionByName(read("quarantine"))
    return keep_first(landings, ["member_path"], [F.col("landed_at").desc(), F.col("status").desc()])


def stream_award_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed award table: latest landing per member path,
    well-formed documents of integer-year archives only."""
    latest = _latest_landings(spark, out_dir)
    return latest.where((F.col("status") == "ok") & F.col("Year").isNotNull()).select(
        F.col("member_path").alias("source_path"), "Year", "AwardID", "AwardTitle", "AwardAmount",
        "Institution_Name", "Institution_OrgUEINum",
    )


def stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Members whose latest landing is not a well-formed award document."""
    return _latest_landings(spark, out_dir).where((F.col("status") != "ok") & F.col("Year").isNotNull()).select(
        F.col("member_path").alias("FilePath"), "archive", F.col("Year").alias("year")
    )


def award_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed award documents into a fresh landing log and
    return the resulting award table."""
    out = job_dir(spark, "award-stream")
    folder, pattern = table_source(spark, data_dir)
    run_award_stream(spark, folder, out, pattern)
    return stream_award_table(spark, out)


DOCUMENT_COLUMNS = ["Year", "landed", "member_path", "key", "cents", "has_amount"]
AWARD_STATE_SCHEMA = "year int, landed long, path string, institution string, cents long, has_amount int"
DELTA_SCHEMA = "institution_key string, cents long, amounts int, awards int"


def _award_deltas(award: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep an award's winning document (greatest year, then landing, then
    path); when it changes, take back the old one's share and add the new one's."""
    before = state.get if state.exists else None
    best = before
    for pdf in batches:
        # Most awards bring one row; itertuples would cost more than all other work on it.
        for year, landed, path, key, cents, has_amount in zip(*(pdf[c] for c in DOCUMENT_COLUMNS)):
            key = None if pd.isna(key) else key
            cents = None if pd.isna(cents) else int(cents)
            found = (int(year), int(landed), path, key, cents, int(has_amount))
            if best is None or found[:3] > tuple(best[:3]):
                best = found
    if best == before:
        return
    state.update(best)
    shares = [
        (version[3], sign * (version[4] or 0), sign * version[5], sign)
        for version, sign in ((before, -1), (best, 1))
        if version is not None and version[3] is not None
    ]
    if shares:
        yield pd.DataFrame(shares, columns=["institution_key", "cents", "amounts", "awards"])


def run_institution_totals(
    spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> None:
    """Stream member files in ``folder`` into institution total deltas below ``out_dir``."""
    members = parsed_members(member_stream(spark, folder, pattern, max_files_per_trigger))
    documents = members.where((F.col("status") == "ok") & F.col("Year").isNotNull()).select(
        "AwardID",
        "member_path",
        F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed"),
        "Year",
        institution_key().alias("key"),
        (to_money("AwardAmount") * 100).cast("long").alias("cents"),
        to_money("AwardAmount").isNotNull().cast("int").alias("has_amount"),
    )
    deltas = documents.groupBy("AwardID").applyInPandasWithState(
        _award_deltas, DELTA_SCHEMA, AWARD_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    (
        deltas.writeStream.foreachBatch(lambda batch, batch_id: _append(batch, batch_id, os.path.join(out_dir, "deltas")))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def institution_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals per institution key from the emitted deltas."""
    deltas = spark.read.schema(f"{DELTA_SCHEMA}, batch long").parquet(os.path.join(out_dir, "deltas"))
    per = deltas.groupBy("institution_key").agg(
        F.sum("cents").alias("cents"), F.sum("amounts").alias("n"), F.sum("awards").alias("awards")
    )
    return per.where(F.col("awards") > 0).select(
        "institution_key",
        (F.col("cents").cast("decimal(20,0)") / F.lit(Decimal(100))).cast("decimal(18,2)").alias("Sum"),
        F.col("n").cast("bigint").alias("Count"),
    )


def stream_institution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed award documents into running institution totals."""
    out = job_dir(spark, "institution-totals")
    folder, pattern = table_source(spark, data_dir)
    run_institution_totals(spark, folder, out, pattern)
    return institution_totals(spark, out)
