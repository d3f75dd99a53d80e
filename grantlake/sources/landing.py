"""From landed archive members to the award tables every report starts from.

Three levels, each a DataFrame:

* ``landed_members``: one row per distinct ``member_path``, its latest
  landing, parsed in place (before any shuffle, so the exchange carries the
  projected fields rather than the raw XML text) and given a ``status``.
* ``award_documents``: the well-formed members of integer-year archives;
  several documents may share an ``AwardID`` (amendments).
* ``current_awards``: one row per exact ``AwardID`` text, out of every
  well-formed landing the one from the greatest archive year, then the
  latest landing. A later broken landing of a member doesn't take an award
  away, and two awards that once shared a member path both count.

Both selections are a ``row_number`` window, which lets Catalyst prune every
column a report does not use below the exchange; the window keys are member
paths and award ids, which have no heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.columns import archive_year
from grantlake.sources.award_xml import award_columns, parse_documents
from grantlake.sources.tables import read_table


def keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (a list of sort Columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def spread_members(docs: DataFrame) -> DataFrame:
    """Members hashed by ``member_path`` into the session's shuffle
    partitions when the scan yields fewer partitions than that (a large
    file with one row group, say), so documents are parsed in parallel; the
    later selection per member path reuses this partitioning. A scan split
    into many partitions, the normal case at scale, is returned as is: its
    documents are parsed where they are read and only projected fields are
    shuffled."""
    target = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if docs.rdd.getNumPartitions() < target:
        return docs.repartition(target, "member_path")
    return docs


def landed_members(docs: DataFrame, fields=None) -> DataFrame:
    """One row per ``member_path`` landed in an integer-year archive: the latest such landing, parsed.

    Columns: ``member_path``, ``archive``, ``landed_at``, ``Year``, ``status`` (``ok``, ``no_award``, ``malformed``), the award
    fields, ``Investigators`` and ``ProgramElements``. Fields are null unless
    ``status`` is ``ok``. Exact repeats and identical re-landings collapse.
    ``fields`` limits the parsed award columns (AwardID always).
    """
    members = spread_members(docs.where(archive_year("archive").isNotNull())).withColumn("Year", archive_year("archive"))
    flat = award_columns(parse_documents(members, fields=fields), fields)
    return keep_first(
        flat,
        ["member_path"],
        [F.col("landed_at").desc(), F.col("status").desc(), F.col("AwardID").asc_nulls_last()],
    )


def award_documents(docs: DataFrame, min_year: int | None = None, fields=None) -> DataFrame:
    """Well-formed award documents of integer-year archives (above
    ``min_year`` when given), one per member path, latest landing."""
    out = landed_members(docs, fields).where((F.col("status") == "ok") & F.col("Year").isNotNull())
    if min_year is not None:
        out = out.where(F.col("Year") > F.lit(min_year))
    return out.withColumnRenamed("member_path", "source_path")


def landed_documents(docs: DataFrame, fields=None) -> DataFrame:
    """Every landed row that is a well-formed award document of an
    integer-year archive, re-landings included."""
    parsed = parse_documents(spread_members(docs).withColumn("Year", archive_year("archive")), fields=fields)
    flat = award_columns(parsed, fields)
    return flat.where((F.col("status") == "ok") & F.col("Year").isNotNull()).withColumnRenamed("member_path", "source_path")


def latest_awards(documents: DataFrame) -> DataFrame:
    """One row per exact AwardID text of ``landed_documents``: greatest archive year, then latest landing."""
    return keep_first(documents, ["AwardID"], [F.col("Year").desc(), F.col("landed_at").desc(), F.col("source_path").desc()])


def current_awards(docs: DataFrame, fields=None) -> DataFrame:
    """One row per exact AwardID text: greatest archive year, then latest landing."""
    return latest_awards(landed_documents(docs, fields))


def read_awards(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    """``current_awards`` of the ``award_docs`` table in ``data_dir``,
    parsing only ``fields`` when given."""
    return current_awards(read_table(spark, data_dir, "award_docs"), fields)


def read_award_documents(
    spark: SparkSession, data_dir: str, min_year: int | None = None, fields=None
) -> DataFrame:
    """``award_documents`` of the ``award_docs`` table in ``data_dir``,
    parsing only ``fields`` when given."""
    return award_documents(read_table(spark, data_dir, "award_docs"), min_year, fields)
