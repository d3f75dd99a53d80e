"""Award-level tables: wide and long investigator layouts, filters, flags
read from titles, durations, duplicates and the merged current award table.

Everything here is a projection or a filter of award rows, except the
duplicate listing (one window by award id) and the merged store (one
aggregation by award id); none of them shuffles on a skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from grantlake.functions.columns import bucket, parse_date, years_between
from grantlake.sources.award_xml import award_columns, parse_documents
from grantlake.sources.landing import landed_documents, read_award_documents, read_awards, spread_members
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import read_table

# Investigator fields of the numbered slots, as (element, slot suffix).
SLOT_FIELDS = [("FirstName", "FirstName"), ("LastName", "LastName"), ("EmailAddress", "Email"), ("NSF_ID", "NSFID")]


def investigator_slot(n: int, field: str) -> Column:
    """``field`` of the ``n``-th (1-based) investigator; null when absent."""
    return F.get(F.col("Investigators"), n - 1).getField(field)


def widen(documents: DataFrame, slots: int = 3) -> DataFrame:
    """Award documents with investigators 1..``slots`` as numbered columns."""
    cols = [
        investigator_slot(n, field).alias(f"Investigator{n}_{suffix}")
        for n in range(1, slots + 1)
        for field, suffix in SLOT_FIELDS
    ]
    return documents.select("source_path", "AwardID", "Year", *cols)


def awards_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per award document with its first three investigators as slots."""
    return widen(read_award_documents(spark, data_dir, fields=["Investigators"]))


def lengthen(documents: DataFrame, slots: int = 3) -> DataFrame:
    """One row per document and investigator slot 1..``slots``, dropping
    slots whose four fields are all null (the unpivot of ``widen``)."""
    slot_structs = F.array(
        *[
            F.struct(
                F.lit(n).alias("Investigator_Number"),
                *[investigator_slot(n, field).alias(f"Investigator_{suffix}") for field, suffix in SLOT_FIELDS],
            )
            for n in range(1, slots + 1)
        ]
    )
    out = documents.select("source_path", "AwardID", F.inline(slot_structs))
    fields = [f"Investigator_{suffix}" for _, suffix in SLOT_FIELDS]
    keep = F.lit(False)
    for f in fields:
        keep = keep | F.col(f).isNotNull()
    return out.where(keep).select(
        "source_path", "AwardID", F.col("Investigator_Number").cast("int").alias("Investigator_Number"), *fields
    )


def investigators_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigator slots of each award document, one row per filled slot."""
    return lengthen(read_award_documents(spark, data_dir, fields=["Investigators"]))


def with_investigators(awards: DataFrame, fields: tuple[str, ...] = ("FirstName", "LastName", "NSF_ID")) -> DataFrame:
    """Awards left-joined to their own investigators: one row per award and
    investigator, an award without any kept once with nulls. The join is
    an outer explode of the award's array, so it needs no shuffle."""
    out = awards.select("*", F.posexplode_outer("Investigators").alias("_pos", "_inv"))
    return out.withColumn("PI_num", (F.col("_pos") + 1).cast("int")).select(
        *[c for c in awards.columns], "PI_num", *[F.col(f"_inv.{f}").alias(f) for f in fields]
    )


def awards_with_investigators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current award and investigator."""
    awards = read_awards(spark, data_dir, ["AwardTitle", "Investigators"]).select("AwardID", "Year", "AwardTitle", "Investigators")
    return with_investigators(awards).drop("Investigators")


def in_city(awards: DataFrame, city: str) -> DataFrame:
    """Awards whose institution city equals ``city`` ignoring case."""
    return awards.where(F.lower("Institution_City") == F.lower(F.lit(city)))


def awards_in_city(spark: SparkSession, data_dir: str, city: str = "Lorsel") -> DataFrame:
    """Current awards of institutions in ``city``."""
    out = in_city(read_awards(spark, data_dir, ["Institution_Name", "Institution_City", "AwardAmount"]), city)
    return out.select("AwardID", "Year", "Institution_Name", "Institution_City", "AwardAmount")


def _word(term: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}]){term}(?![\p{{L}}\p{{N}}])"


def _phase(program: str, phase: str) -> str:
    # The phase numeral must not run on into another letter (so I is not II).
    return rf"{program}\s+Phase\s+{phase}(?!\p{{L}})"


def title_flags(title: Column, prefix: str = "") -> list[Column]:
    """sbir, sbir_1, sbir_2, sttr, sttr_1, sttr_2 as 0/1 from an award title:
    the programme as a whole word, and 'Phase I' / 'Phase II' after it, all
    ignoring case. A null title gives zeros. Names carry ``prefix``."""
    def flag(pattern: str, name: str) -> Column:
        return F.coalesce(title.rlike("(?iU)" + pattern).cast("int"), F.lit(0)).alias(prefix + name)

    return [
        flag(_word("SBIR"), "sbir"),
        flag(_phase("SBIR", "I"), "sbir_1"),
        flag(_phase("SBIR", "II"), "sbir_2"),
        flag(_word("STTR"), "sttr"),
        flag(_phase("STTR", "I"), "sttr_1"),
        flag(_phase("STTR", "II"), "sttr_2"),
    ]


def title_programme_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-business programme and phase flags of each award, from its title."""
    return read_awards(spark, data_dir, ["AwardTitle"]).select("AwardID", *title_flags(F.col("AwardTitle")))


def programme_match(term: str) -> Column:
    """Title or any programme element text contains ``term``, ignoring case."""
    t = F.lower(F.lit(term))
    in_title = F.coalesce(F.lower("AwardTitle").contains(t), F.lit(False))
    in_elements = F.exists("ProgramElements", lambda p: F.coalesce(F.lower(p.getField("Text")).contains(t), F.lit(False)))
    return in_title | F.coalesce(in_elements, F.lit(False))


def programme_subset(spark: SparkSession, data_dir: str, term: str = "I-Corps") -> DataFrame:
    """Current awards of a named programme (I-Corps, SBIR or STTR)."""
    out = read_awards(spark, data_dir, ["AwardTitle", "ProgramElement1_Text", "ProgramElements"]).where(programme_match(term))
    return out.select("AwardID", "Year", "AwardTitle", "ProgramElement1_Text")


def durations(awards: DataFrame) -> DataFrame:
    """Add start_year, years (effective date to last amendment) and bucket."""
    start = parse_date("AwardEffectiveDate")
    years = years_between(parse_date("MaxAmdLetterDate"), start)
    return awards.withColumn("start_year", F.year(start)).withColumn("years", years).withColumn(
        "bucket", bucket(F.col("years"))
    )


def award_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in years of each award and its bucket."""
    return durations(read_awards(spark, data_dir, ["AwardEffectiveDate", "MaxAmdLetterDate"])).select("AwardID", "start_year", "years", "bucket")


def duplicate_rows(docs: DataFrame) -> DataFrame:
    """Every landed row whose xml parses with an Award element and whose
    AwardID occurs in two or more such rows, with that count."""
    parsed = award_columns(parse_documents(spread_members(docs).withColumn("Year", F.lit(None).cast("int")), fields=[]), [])
    ok = parsed.where(F.col("status") == "ok").select("member_path", "archive", "landed_at", "AwardID")
    counted = ok.withColumn("copies", F.count("*").over(Window.partitionBy("AwardID")))
    return counted.where(F.col("copies") >= 2)


def duplicate_award_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed award rows whose award id occurs more than once."""
    return duplicate_rows(read_table(spark, data_dir, "award_docs"))


# Fields the stored table keeps of an award's winning document.
STORE_FIELDS = ["AwardAmount", "MaxAmdLetterDate", "AwardTitle", "Institution_OrgUEINum"]
# The store is divided by a hash of the award id; a merge rewrites only the parts it touches.
STORE_PARTS = 64


def _merged(rows: DataFrame) -> DataFrame:
    paths = F.array_sort(F.array_distinct(F.flatten(F.collect_set("paths"))))
    return rows.groupBy("AwardID").agg(F.max("winner").alias("winner"), paths.alias("paths"))


def merge_awards(documents: DataFrame) -> DataFrame:
    """One row per award id of ``documents`` (``landed_documents`` rows):
    ``winner`` (the document of the greatest archive year, then latest
    landing) and ``paths`` (the distinct member paths seen for it). Both are
    order-free, so merging archives in any order, or the same one twice,
    gives the same table."""
    winner = F.struct("Year", "landed_at", "source_path", *STORE_FIELDS)
    return _merged(documents.select("AwardID", winner.alias("winner"), F.array("source_path").alias("paths")))


def _with_part(awards: DataFrame) -> DataFrame:
    return awards.withColumn("part", F.pmod(F.xxhash64("AwardID"), F.lit(STORE_PARTS)).cast("int"))


def merge_into_store(spark: SparkSession, store_dir: str, documents: DataFrame) -> DataFrame:
    """Merge ``documents`` into the award table stored under ``store_dir`` and return it.

    Only the parts that hold a merged award are read and written again. A
    merge that stops half-way is completed by running it again.
    """
    try:
        stored = spark.read.parquet(store_dir)
    except AnalysisException:
        stored = None
    new = _with_part(merge_awards(documents))
    if stored is not None:
        new = new.checkpoint()
        touched = [r["part"] for r in new.select("part").distinct().collect()]  # at most STORE_PARTS rows
        # The parts to be replaced are read before they are written.
        new = _with_part(_merged(stored.where(F.col("part").isin(touched)).unionByName(new))).checkpoint()
    new.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(store_dir)
    return spark.read.parquet(store_dir)


def current_table(store: DataFrame) -> DataFrame:
    """The stored award table as columns, with ``versions``, the number of member paths that held the award."""
    return store.select(
        "AwardID", "winner.Year", "winner.source_path", "winner.AwardAmount", "winner.MaxAmdLetterDate", "winner.AwardTitle",
        "winner.Institution_OrgUEINum",
        F.size("paths").cast("bigint").alias("versions"),
    )


def awards_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed award document into a fresh stored award table
    and return it: one row per award id, the latest amendment winning."""
    store = job_dir(spark, "award-store")
    documents = landed_documents(read_table(spark, data_dir, "award_docs"), STORE_FIELDS)
    return current_table(merge_into_store(spark, store, documents))


EXPORT_FIELDS = [
    "AwardTitle", "AwardEffectiveDate", "AwardAmount", "Institution_Name", "Institution_City", "Institution_Zip",
    "Institution_OrgUEINum", "ProgramElement1_Text", "AbstractNarration",
]
# Text survives these options character for character; only an empty one comes back as null.
EXACT_CSV = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A file with quoted line breaks is read by one task, so no file grows beyond this.
EXPORT_ROWS_PER_FILE = 100_000


def export_csv(awards: DataFrame, out_dir: str) -> DataFrame:
    """Write ``awards`` as headered CSV files by ``Year`` below ``out_dir``, in
    place of what an earlier export wrote there, and return them read back."""
    schema = awards.schema
    writer = awards.hint("rebalance", "Year").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(maxRecordsPerFile=EXPORT_ROWS_PER_FILE, **EXACT_CSV).partitionBy("Year").csv(out_dir)
    return awards.sparkSession.read.schema(schema).options(**EXACT_CSV).csv(out_dir).select(awards.columns)


def awards_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current awards as CSV by year and read the files back."""
    awards = read_awards(spark, data_dir, EXPORT_FIELDS).select("AwardID", "Year", *EXPORT_FIELDS)
    return export_csv(awards, job_dir(spark, "awards-csv"))
