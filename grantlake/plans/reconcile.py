"""Reconcile the flat award feed with the archive awards.

Feed files are stacked without exact repeats, then reduced to one row per
exact id (latest pull, then greatest feed name). Comparisons join the two
sources once on id = AwardID and then work row-locally: every compared
field becomes one element of an array of (field, api, xml) structs, so all
seven fields are checked in a single pass instead of a job per field.
Equality is null-safe: null equals null and differs from any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.columns import parse_date
from grantlake.plans.awards import SLOT_FIELDS
from grantlake.plans.ingest import AWARD_TABLE_COLUMNS
from grantlake.sources.landing import keep_first, landed_documents, read_awards
from grantlake.sources.storage import shared_dir
from grantlake.sources.tables import API_FIELDS, read_table

# Compared fields: (name, feed column, archive award column or expression).
DIFF_FIELDS = [
    ("title", "title", "AwardTitle"),
    ("startDate", "startDate", "AwardEffectiveDate"),
    ("expDate", "expDate", "AwardExpirationDate"),
    ("fundsObligatedAmt", "fundsObligatedAmt", "AwardAmount"),
    ("awardeeCity", "awardeeCity", "Institution_City"),
    ("ueiNumber", "ueiNumber", "Institution_OrgUEINum"),
    ("piEmail", "piEmail", "Lead_EmailAddress"),
]

# Fields whose completeness is compared: (name, feed column, archive column).
NULL_FIELDS = [
    ("title", "title", "AwardTitle"),
    ("startDate", "startDate", "AwardEffectiveDate"),
    ("expDate", "expDate", "AwardExpirationDate"),
    ("fundsObligatedAmt", "fundsObligatedAmt", "AwardAmount"),
    ("awardeeCity", "awardeeCity", "Institution_City"),
    ("ueiNumber", "ueiNumber", "Institution_OrgUEINum"),
    ("abstractText", "abstractText", "AbstractNarration"),
]

# Feed column to archive column, for conforming the feed to the award
# table. Where two feed columns name one archive column, the first that isn't
# null counts.
FEED_TO_ARCHIVE = [
    ("id", "AwardID"),
    ("title", "AwardTitle"),
    ("agency", "Agency"),
    ("startDate", "AwardEffectiveDate"),
    ("expDate", "AwardExpirationDate"),
    ("fundsObligatedAmt", "AwardAmount"),
    ("estimatedTotalAmt", "AwardTotalIntnAmount"),
    ("date", "MinAmdLetterDate"),
    ("awardeeName", "Institution_Name"),
    ("awardeeCity", "Institution_City"),
    ("awardeeStateCode", "Institution_State"),
    ("awardeeZipCode", "Institution_Zip"),
    ("ueiNumber", "Institution_OrgUEINum"),
    ("abstractText", "AbstractNarration"),
    ("poName", "ProgramOfficer_Name"),
    ("primaryProgram", "ProgramElement1_Text"),
    ("fundProgramName", "ProgramElement1_Text"),
    ("dirAbbr", "Directorate_Abbreviation"),
    ("piFirstName", "Investigator1_FirstName"),
    ("piLastName", "Investigator1_LastName"),
    ("piEmail", "Investigator1_Email"),
    ("transType", "TRAN_TYPE"),
    ("cfdaNumber", "CFDA_NUM"),
    ("perfCity", "Performance_Institution_City"),
    ("perfStateCode", "Performance_Institution_State"),
    ("perfZipCode", "Performance_Institution_Zip"),
]


# DuckDB statement of the stacked feed: whole-row distinct.
STACK_API_FEEDS_SQL = "SELECT DISTINCT " + ", ".join(API_FIELDS + ["pulled_at"]) + " FROM api_awards"


def stack_feeds(api: DataFrame) -> DataFrame:
    """All feed rows without exact repeats (null equal to null)."""
    return api.distinct()


def stack_api_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pulled feed file stacked into one table without exact repeats."""
    return stack_feeds(read_table(spark, data_dir, "api_awards"))


def latest_feed_rows(api: DataFrame) -> DataFrame:
    """One feed row per exact id: latest pulled_at, then greatest feed."""
    return keep_first(
        stack_feeds(api), ["id"], [F.col("pulled_at").desc(), F.col("feed").desc()] + [F.col(c).asc() for c in API_FIELDS if c not in ("id", "feed")]
    )


def _sources(spark: SparkSession, data_dir: str, compared=()) -> tuple[DataFrame, DataFrame]:
    """Current feed records and archive awards, these with the archive columns of ``compared`` only."""
    api = latest_feed_rows(read_table(spark, data_dir, "api_awards"))
    fields = [column for _, _, column in compared]
    if "Lead_EmailAddress" not in fields:
        return api, read_awards(spark, data_dir, fields)
    xml = read_awards(spark, data_dir, [*fields, "Investigators"])
    return api, xml.withColumn("Lead_EmailAddress", F.get(F.col("Investigators"), 0).getField("EmailAddress"))


def missing_from_archive(api: DataFrame, xml: DataFrame) -> DataFrame:
    """Feed rows whose exact id is no archive AwardID."""
    return api.join(xml.select(F.col("AwardID").alias("id")), "id", "left_anti")


def api_awards_missing_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records without an award document in the archives."""
    api, xml = _sources(spark, data_dir)
    return missing_from_archive(api, xml).select("id", "title", "awardeeName", "date", "feed")


def _matched(api: DataFrame, xml: DataFrame, fields) -> DataFrame:
    api_cols = [F.col(a).alias(f"api_{n}") for n, a, _ in fields]
    xml_cols = [F.col(x).alias(f"xml_{n}") for n, _, x in fields]
    a = api.select(F.col("id").alias("AwardID"), *api_cols)
    x = xml.select("AwardID", "Year", *xml_cols)
    return a.join(x, "AwardID")


def _differences(matched: DataFrame) -> Column:
    items = [
        F.struct(F.lit(n).alias("field"), F.col(f"api_{n}").alias("api_value"), F.col(f"xml_{n}").alias("xml_value"))
        for n, _, _ in DIFF_FIELDS
    ]
    return F.filter(F.array(*items), lambda s: ~s.getField("api_value").eqNullSafe(s.getField("xml_value")))


def field_differences(api: DataFrame, xml: DataFrame) -> DataFrame:
    """One row per matched award and compared field whose values differ."""
    matched = _matched(api, xml, DIFF_FIELDS)
    return matched.select("AwardID", F.inline(_differences(matched)))


def api_xml_field_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every differing field of awards present in both sources, with both values."""
    api, xml = _sources(spark, data_dir, DIFF_FIELDS)
    return field_differences(api, xml)


def diff_summary(api: DataFrame, xml: DataFrame) -> DataFrame:
    """'new' feed records, matched awards differing at all, and per field, from one join of both sides."""
    a = api.select(F.col("id").alias("AwardID"), *[F.col(a).alias(f"api_{n}") for n, a, _ in DIFF_FIELDS])
    x = xml.select("AwardID", F.lit(True).alias("found"), *[F.col(x).alias(f"xml_{n}") for n, _, x in DIFF_FIELDS])
    differs = [(~F.col(f"api_{n}").eqNullSafe(F.col(f"xml_{n}"))).alias(n) for n, _, _ in DIFF_FIELDS]
    flags = a.join(x, "AwardID", "left").select("found", *differs)
    names = [n for n, _, _ in DIFF_FIELDS]
    count = lambda where: F.count_if(F.coalesce(where, F.lit(False)))
    one = flags.agg(
        count(F.col("found").isNull()).alias("_new"),
        count(F.col("found") & F.greatest(*names)).alias("_any"),
        *[count(F.col("found") & F.col(n)).alias(n) for n in names],
    )
    none = F.lit(None).cast("string")
    rows = [("new", none, "_new"), ("differing", none, "_any"), *[("differing", F.lit(n), n) for n in names]]
    return one.select(F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), f.alias("field"), F.col(c).alias("records")) for k, f, c in rows])))


def api_xml_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed records are new and how many differ, in total and per field."""
    api, xml = _sources(spark, data_dir, DIFF_FIELDS)
    return diff_summary(api, xml)


def reconcile(api: DataFrame, xml: DataFrame) -> DataFrame:
    """The reconciliation report of the feed against the archives, by ``kind``:

    - ``new``: a feed record that the archives lack;
    - ``differing``: a field of a matched award, with both values;
    - ``completeness``: a field, with the share of matched awards (0 to 1) that
      have it in the feed and in the archives.

    The two sides are joined once.
    """
    fields = list({f[0]: f for f in [*DIFF_FIELDS, *NULL_FIELDS]}.values())
    a = api.select(F.col("id").alias("AwardID"), *[F.col(a).alias(f"api_{n}") for n, a, _ in fields])
    x = xml.select("AwardID", F.lit(True).alias("_found"), *[F.col(x).alias(f"xml_{n}") for n, _, x in fields])
    shared_dir(api.sparkSession)
    joined = a.join(x, "AwardID", "left").checkpoint()
    matched = joined.where("_found")
    none = F.lit(None).cast("string")
    new = joined.where("_found is null").select(
        F.lit("new").alias("kind"), "AwardID", none.alias("field"), none.alias("api_value"), none.alias("xml_value")
    )
    differing = matched.select(F.lit("differing").alias("kind"), "AwardID", F.inline(_differences(matched)))
    filled = lambda c: F.round(F.count(c) / F.count("*"), 4).cast("string")
    shares = matched.agg(
        F.array(
            *[F.struct(F.lit(n).alias("field"), filled(f"api_{n}").alias("api_value"), filled(f"xml_{n}").alias("xml_value")) for n, _, _ in fields]
        ).alias("shares")
    )
    completeness = shares.select(F.lit("completeness").alias("kind"), none.alias("AwardID"), F.inline("shares"))
    return new.unionByName(differing).unionByName(completeness)


def reconcile_api_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """New feed records, field differences and completeness against the archive awards."""
    api, xml = _sources(spark, data_dir, [*DIFF_FIELDS, *NULL_FIELDS])
    return reconcile(api, xml)


def api_year() -> Column:
    """Calendar year of the feed's first amendment date (MM/dd/yyyy)."""
    return F.year(parse_date("date"))


def yearly_counts(api: DataFrame, xml: DataFrame) -> DataFrame:
    """Awards per year on each side, zero-filled, by year."""
    a = api.select(api_year().alias("year")).where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count("*").alias("api_awards")
    )
    x = xml.groupBy(F.col("Year").alias("year")).agg(F.count("*").alias("xml_awards"))
    out = a.join(x, "year", "full").fillna(0, subset=["api_awards", "xml_awards"])
    return out.select(F.col("year").cast("int").alias("year"), "api_awards", "xml_awards").orderBy("year")


def yearly_awards_api_vs_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards per year in the feed and in the archives side by side."""
    api, xml = _sources(spark, data_dir)
    return yearly_counts(api, xml)


def common_award_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids present in both the feed and the archives, with row counts on each side."""
    api = read_table(spark, data_dir, "api_awards").groupBy(F.col("id").alias("AwardID")).agg(
        F.count("*").alias("api_rows")
    )
    docs = landed_documents(read_table(spark, data_dir, "award_docs"), ["AwardID"]).groupBy("AwardID").agg(F.count("*").alias("xml_docs"))
    return api.join(docs, "AwardID").select("AwardID", "api_rows", "xml_docs")


def null_comparison(api: DataFrame, xml: DataFrame, min_year: int = 1980) -> DataFrame:
    """Per compared field, nulls and rows in the feed and in the archives."""
    xml = xml.where(F.col("Year") >= F.lit(min_year))
    a = api.agg(F.count("*").alias("rows_api"), *[F.count_if(F.col(c).isNull()).alias(n) for n, c, _ in NULL_FIELDS])
    x = xml.agg(F.count("*").alias("rows_xml"), *[F.count_if(F.col(c).isNull()).alias(n) for n, _, c in NULL_FIELDS])
    a_long = a.unpivot(["rows_api"], [n for n, _, _ in NULL_FIELDS], "field", "null_api")
    x_long = x.unpivot(["rows_xml"], [n for n, _, _ in NULL_FIELDS], "field", "null_xml")
    return a_long.join(x_long, "field").select("field", "null_api", "null_xml", "rows_api", "rows_xml")


def api_xml_null_comparison(spark: SparkSession, data_dir: str, min_year: int = 1980) -> DataFrame:
    """Null counts of each shared field in the feed and in the archives."""
    api, xml = _sources(spark, data_dir, NULL_FIELDS)
    return null_comparison(api, xml, min_year)


def nulls_by_year(api: DataFrame, xml: DataFrame) -> DataFrame:
    """On awards in both sources: per side, own year and field, nulls and rows."""
    ids = xml.select(F.col("AwardID").alias("id"))
    shared_api = api.join(ids, "id", "left_semi").withColumn("year", api_year())
    shared_xml = xml.join(api.select(F.col("id").alias("AwardID")), "AwardID", "left_semi").withColumn(
        "year", F.col("Year")
    )
    names = [n for n, _, _ in NULL_FIELDS]

    def side(df: DataFrame, label: str, idx: int) -> DataFrame:
        per = df.groupBy("year").agg(
            F.count("*").alias("rows"), *[F.count_if(F.col(f[idx]).isNull()).alias(f[0]) for f in NULL_FIELDS]
        )
        return per.unpivot(["year", "rows"], names, "field", "nulls").select(
            F.lit(label).alias("side"), F.col("year").cast("int").alias("year"), "field", "nulls", "rows"
        )

    return side(shared_api, "api", 1).unionByName(side(shared_xml, "xml", 2))


def api_xml_nulls_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per year and field on each side, over awards in both sources."""
    api, xml = _sources(spark, data_dir, NULL_FIELDS)
    return nulls_by_year(api, xml)


def completeness_by_year(api: DataFrame, xml: DataFrame) -> DataFrame:
    """Null cells per year on each side and whether the archives are more complete."""
    per = nulls_by_year(api, xml).groupBy("year").agg(
        F.sum(F.when(F.col("side") == "api", F.col("nulls")).otherwise(0)).cast("bigint").alias("api_nulls"),
        F.sum(F.when(F.col("side") == "xml", F.col("nulls")).otherwise(0)).cast("bigint").alias("xml_nulls"),
    )
    return per.withColumn("xml_better", F.col("xml_nulls") < F.col("api_nulls"))


def api_xml_completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years where the archives are more complete than the feed, with null totals."""
    api, xml = _sources(spark, data_dir, NULL_FIELDS)
    return completeness_by_year(api, xml)


def conform_feed(api: DataFrame, target_columns: list[str]) -> DataFrame:
    """Feed rows in the archive's columns: renamed by ``FEED_TO_ARCHIVE``,
    with ``Year`` from the first amendment date.

    ``target_columns`` come first, empty where the feed has nothing for them.
    Then come the other renamed columns and, under their own names, those that
    no archive column stands for; so no feed column is lost. Null texts become
    empty ones.
    """
    sources: dict[str, list[str]] = {}
    for feed_column, archive_column in FEED_TO_ARCHIVE:
        sources.setdefault(archive_column, []).append(feed_column)
    mapped = {feed_column for feed_column, _ in FEED_TO_ARCHIVE}
    texts = [c for c in [*target_columns, *[c for c in sources if c not in target_columns]] if c != "Year"]
    columns = {c: F.coalesce(*[F.col(f) for f in sources.get(c, [])], F.lit("")).alias(c) for c in texts}
    columns["Year"] = api_year().cast("int").alias("Year")
    order = [*target_columns, *[c for c in columns if c not in target_columns]]
    rest = [c for c in api.columns if c not in mapped and c not in columns]
    kept = [F.coalesce(c, F.lit("")).alias(c) if dict(api.dtypes)[c] == "string" else F.col(c) for c in rest]
    return api.select(*[columns[c] for c in order], *kept)


def api_feed_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked feed in the archive award table's columns."""
    slots = [f"Investigator{n}_{suffix}" for n in range(1, 4) for _, suffix in SLOT_FIELDS]
    target = [c for c in AWARD_TABLE_COLUMNS if c != "source_path"] + slots
    return conform_feed(stack_feeds(read_table(spark, data_dir, "api_awards")), target)
