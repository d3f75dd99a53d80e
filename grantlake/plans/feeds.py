"""Award feeds: load pulled CSV files, and follow how awards change between pulls.

Pulled files differ in their columns and are sometimes cut off or damaged. A
file is read inside one task, record by record, so that a bad record costs
only itself. Everything read is stored once; the current awards, what was set
aside and the report per file derive from that stored table.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.columns import blank_to_null, parse_date
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import API_FIELDS, read_table

# Columns that a pulled file may have, by header name.
FEED_FILE_FIELDS = [
    "id", "title", "abstractText", "awardeeName", "awardeeCity", "awardeeStateCode", "ueiNumber", "date",
    "startDate", "expDate", "fundsObligatedAmt", "pdPIName", "piEmail", "coPDPI", "primaryProgram",
]

RECORDS_PER_BATCH = 1000


def _records(content: bytes) -> Iterator[tuple[int, str | None, dict[str, str]]]:
    """Place, reason for being set aside (or None) and fields of each record
    of a CSV file; place 0 stands for the file as a whole."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        yield 0, str(exc), {}
        return
    csv.field_size_limit(max(len(text), 1))
    rows = csv.reader(io.StringIO(text, newline="\n"), strict=True)
    header: list[str] | None = None
    place = 0
    while True:
        try:
            row = next(rows)
        except StopIteration:
            break
        except csv.Error as exc:
            row, reason = [], str(exc)
        else:
            if not row:  # a blank line
                continue
            reason = None
        if header is None:
            if "id" not in row:
                break
            header = row
            continue
        place += 1
        if reason is None and len(row) != len(header):
            reason = f"{len(row)} fields instead of {len(header)}"
        yield place, reason, {} if reason else dict(zip(header, row, strict=True))
    if header is None:
        yield 0, "no id column", {}


def read_feed_files(files: DataFrame) -> DataFrame:
    """Every record of pulled CSV files (``path``, ``pulled_at``, ``content``).

    Returns ``path``, ``pulled_at``, ``place`` (number of the record in its
    file), ``reason`` (why it was set aside, else null) and the fields of
    ``FEED_FILE_FIELDS``, null where the file lacks them or they are empty. A
    file without an id column gives one row with place 0.
    """
    schema = pa.schema([("path", pa.string()), ("pulled_at", pa.timestamp("us", "UTC")), ("place", pa.int64()), ("reason", pa.string())])
    schema = pa.schema([*schema, *[(f, pa.string()) for f in FEED_FILE_FIELDS]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                path, pulled_at = batch.column("path")[i].as_py(), batch.column("pulled_at")[i].as_py()
                held: list[dict] = []
                for place, reason, fields in _records(batch.column("content")[i].as_py() or b""):
                    held.append({"path": path, "pulled_at": pulled_at, "place": place, "reason": reason, **{f: fields.get(f) or None for f in FEED_FILE_FIELDS}})
                    if len(held) == RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    fields = ", ".join(f"`{f}` string" for f in FEED_FILE_FIELDS)
    return files.select("path", "pulled_at", "content").mapInArrow(run, f"path string, pulled_at timestamp, place long, reason string, {fields}")


def current_feed_records(records: DataFrame) -> DataFrame:
    """One row per trimmed id of accepted ``records``: the latest pull, then
    the greatest path, then the last in its file; ``files`` counts the files
    that hold the id."""
    accepted = records.where("reason is null").withColumn("id", blank_to_null("id")).where("id is not null")
    order = F.struct("pulled_at", "path", "place")
    fields = F.struct(*FEED_FILE_FIELDS[1:])
    # First per file, so that an award in very many pulls is combined before the files are counted.
    per_file = accepted.groupBy("id", "path").agg(F.max(order).alias("order"), F.max_by(fields, order).alias("record"))
    latest = per_file.groupBy("id").agg(
        F.max_by(F.struct("path", "record"), F.col("order")).alias("latest"), F.count("*").alias("files")
    )
    return latest.select("id", "latest.record.*", "latest.path", "files").select(
        *FEED_FILE_FIELDS, F.year(parse_date("date")).alias("Year"), "path", "files"
    )


def load_feed_files(spark: SparkSession, files: DataFrame, out_dir: str) -> dict[str, str]:
    """Read pulled files once and write, below ``out_dir``: ``records``
    (everything read), ``current`` (one row per award), ``set_aside`` (bad files
    and records with the reason) and ``report`` (per file: records read,
    loaded, set aside, and whether the file was accepted).

    Running it again replaces all four. Returns the path of each.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("records", "current", "set_aside", "report")}
    read_feed_files(files).write.mode("overwrite").parquet(paths["records"])
    records = spark.read.parquet(paths["records"])
    current_feed_records(records).write.mode("overwrite").parquet(paths["current"])
    records.where("reason is not null").select("path", "pulled_at", "place", "reason").write.mode("overwrite").parquet(paths["set_aside"])
    per_file = records.groupBy("path").agg(
        F.count_if(F.col("place") > 0).alias("read"),
        F.count_if(F.col("reason").isNull() & blank_to_null("id").isNotNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull() & (F.col("place") > 0)).alias("set_aside"),
        F.coalesce(F.min("place") > 0, F.lit(True)).alias("accepted"),
    )
    # A file with a header only has no records, but belongs in the report.
    report = files.select("path").join(per_file, "path", "left").fillna(0, ["read", "loaded", "set_aside"]).fillna(True, ["accepted"])
    report.write.mode("overwrite").parquet(paths["report"])
    return paths


def feed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pulled feed files into one current record per award."""
    paths = load_feed_files(spark, read_table(spark, data_dir, "feed_files"), job_dir(spark, "feed"))
    return spark.read.parquet(paths["current"])


def change_log(api: DataFrame) -> DataFrame:
    """Each field of an award that differs from the version before it.

    Versions are the distinct rows with the same id, by pull time, feed and
    then all other columns. Returns ``id``, ``version`` (from 1), ``field``,
    ``old_value``, ``new_value`` and ``changed_at``.
    """
    compared = [c for c in API_FIELDS if c not in ("id", "feed")]
    order = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_first() for c in ("pulled_at", "feed", *compared)])
    versions = api.select("id", "feed", "pulled_at", *compared).distinct()
    versions = versions.select("*", F.row_number().over(order).alias("version"), F.lag(F.struct(*compared)).over(order).alias("_before"))
    fields = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col("_before")[c].alias("old_value"), F.col(c).alias("new_value")) for c in compared]
    )
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return versions.where("version > 1").select("id", "version", F.inline(changed), F.col("pulled_at").alias("changed_at"))


def feed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the award feed from one pull to the next."""
    return change_log(read_table(spark, data_dir, "api_awards"))
