"""Parsed award documents, stored so that reports need not parse them again.

Documents are parsed once, when they land, and appended to a table that is
bucketed and sorted by award id. Picking each award's current document and
joining anything to it by award id then needs no shuffle of the stored side,
and a report reads only the columns it names.

The store only grows: a landing that is loaded twice is stored once, and
amended documents stand beside those they replace. A load that stops half-way
is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.sources.award_xml import AWARD_FIELDS
from grantlake.sources.landing import latest_awards, landed_documents
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import read_table

#: All that is parsed of a document.
STORED_FIELDS = [*[name for name, _ in AWARD_FIELDS], "Investigators", "ProgramElements", "Obligations"]
BUCKETS = 64
#: Together these tell one landing of a document from all others.
LANDING = ["source_path", "archive", "landed_at"]


def open_store(spark: SparkSession, table: str, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """The store in ``folder``, known to this session as ``table``; a new folder is an empty store."""
    if not spark.catalog.tableExists(table):
        docs = spark.createDataFrame([], "member_path string, archive string, xml string, landed_at timestamp")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in landed_documents(docs, STORED_FIELDS).schema)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (AwardID) SORTED BY (AwardID) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )
    return spark.table(table)


def load_landings(docs: DataFrame, table: str) -> None:
    """Parse those of ``docs`` (``award_docs`` rows) that the open store ``table`` lacks, and append them."""
    spark = docs.sparkSession
    stored = spark.table(table).select(F.col("source_path").alias("member_path"), "archive", "landed_at").distinct()
    new = docs.join(stored, ["member_path", "archive", "landed_at"], "left_anti")
    parsed = landed_documents(new.select(docs.columns), STORED_FIELDS).dropDuplicates(LANDING)
    # One file a bucket and load, whatever the number of tasks that parse.
    parsed.repartition(BUCKETS, "AwardID").select(spark.table(table).columns).write.insertInto(table)


def stored_awards(spark: SparkSession, table: str) -> DataFrame:
    """Each award's current document out of the open store ``table``: the same rows as parsing all landings again."""
    return latest_awards(spark.table(table))


def award_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed documents into a new store and return its current awards, without their texts."""
    folder = job_dir(spark, "awards")
    table = "awards_" + folder.rsplit("-", 1)[1]
    open_store(spark, table, folder)
    load_landings(read_table(spark, data_dir, "award_docs"), table)
    return stored_awards(spark, table).drop("AbstractNarration", "Obligations", "ProgramElements", "Investigators", "status")
