"""Programme flags and the investigator programme analysis.

Hand-coded sheets (I-Corps, small business) hold messy 0/1 flags; they are
cleaned to integers and reduced to one row per award id (greatest value
per flag) before being joined, so a sheet that codes an award twice never
multiplies award rows. Programme categories come from the first programme
element through a lookup; a person's portfolio is the sorted set of their
award categories. Per-person sets hold at most a handful of categories, so
the grouped ``collect_set`` is bounded whatever the person's award count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.columns import bucket, clean_flag, parse_date, strip, years_between
from grantlake.plans.people import name_conflicts, person_rows
from grantlake.sources.landing import read_awards
from grantlake.sources.tables import read_table

ICORPS_FLAGS = ["teams", "hub", "site", "node"]
SMALLBIZ_FLAGS = ["sbir", "sbir_1", "sbir_2", "sttr", "sttr_1", "sttr_2"]
SHEETS = {"icorps_coded": ICORPS_FLAGS, "smallbiz_coded": SMALLBIZ_FLAGS}

# The four programme types of the portfolio analysis.
PROGRAMME_TYPES = ["sbir", "sttr", "i-corps", "research"]
DEFAULT_CATEGORY = "research"

# Award columns the portfolio reports read.
PORTFOLIO_FIELDS = ["ProgramElement1_Text", "Investigators", "AwardEffectiveDate", "MaxAmdLetterDate"]


def _flag_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN coalesce(TRY_CAST({c} AS INTEGER), 0) "
        f"WHEN {c} = '1.0' THEN 1 ELSE 0 END"
    )


# DuckDB statement of the cleaned I-Corps flags per coded row and their sum.
ICORPS_FEATURE_TOTALS_SQL = (
    "SELECT AwardID, " + ", ".join(f"{_flag_sql(c)} AS {c}" for c in ICORPS_FLAGS) + ", "
    + " + ".join(_flag_sql(c) for c in ICORPS_FLAGS) + " AS total_icorps FROM icorps_coded"
)


def icorps_totals(sheet: DataFrame) -> DataFrame:
    """Each sheet row with its four cleaned I-Corps flags and their sum."""
    flags = [clean_flag(f).alias(f) for f in ICORPS_FLAGS]
    out = sheet.select("AwardID", *flags)
    total = sum((F.col(f) for f in ICORPS_FLAGS[1:]), F.col(ICORPS_FLAGS[0]))
    return out.withColumn("total_icorps", total.cast("int"))


def icorps_feature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-coded I-Corps flags of each coded award as integers, with their sum."""
    return icorps_totals(read_table(spark, data_dir, "icorps_coded"))


def coded_flags(sheet: DataFrame, flags: list[str]) -> DataFrame:
    """One row per AwardID of a coded sheet: the greatest clean value of each flag."""
    return sheet.groupBy("AwardID").agg(*[F.max(clean_flag(f)).alias(f) for f in flags])


def merge_flags(awards: DataFrame, sheets: dict[str, DataFrame]) -> DataFrame:
    """Attach every coded sheet's flags to the awards by exact AwardID; an
    award missing from a sheet gets 0 for its flags."""
    out = awards
    for name, sheet in sheets.items():
        flags = SHEETS[name]
        per_award = coded_flags(sheet, flags).withColumnRenamed("AwardID", "_id")
        out = out.join(per_award, out["AwardID"] == per_award["_id"], "left").drop("_id")
        out = out.fillna(0, subset=flags)
    return out


def _sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SHEETS}


def merge_coded_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current award with its clean hand-coded programme flags."""
    out = merge_flags(read_awards(spark, data_dir, []).select("AwardID"), _sheets(spark, data_dir))
    return out.select("AwardID", *[F.col(f).cast("int").alias(f) for f in ICORPS_FLAGS + SMALLBIZ_FLAGS])


def coded_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each clean coded flag over all awards, one row per flag."""
    flags = ICORPS_FLAGS + SMALLBIZ_FLAGS
    merged = merge_coded_flags(spark, data_dir)
    one = merged.agg(*[F.sum(f).cast("bigint").alias(f) for f in flags])
    return one.unpivot([], flags, "Feature", "Total")


def coded_sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coded sheet: distinct ids, how many are archive awards, how many not.

    Award ids of the archives and of each sheet are tagged and grouped by id
    once; a single aggregation then counts every sheet against the archives.
    """
    tagged = read_awards(spark, data_dir, []).select("AwardID", F.lit("master").alias("_src"))
    for name in SHEETS:
        tagged = tagged.unionByName(read_table(spark, data_dir, name).select("AwardID", F.lit(name).alias("_src")))
    per_id = tagged.groupBy("AwardID").agg(F.collect_set("_src").alias("_srcs"))
    in_master = F.array_contains("_srcs", "master")
    aggs = [F.count_if(in_master).alias("master_ids")]
    for name in SHEETS:
        aggs += [
            F.count_if(F.array_contains("_srcs", name)).alias(f"{name}_ids"),
            F.count_if(F.array_contains("_srcs", name) & in_master).alias(f"{name}_found"),
        ]
    one = per_id.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("sheet"), F.col(f"{name}_ids").alias("sheet_ids"), F.col(f"{name}_found").alias("found"))
            for name in SHEETS
        ]
    )
    out = one.select(F.inline(rows), "master_ids")
    return out.select("sheet", "sheet_ids", "found", (F.col("sheet_ids") - F.col("found")).alias("missing"), "master_ids")


def _category_lookup(categories: DataFrame) -> DataFrame:
    keyed = categories.select(
        F.lower(strip("ProgramElement1_Text")).alias("_key"), F.lower("Category").alias("_category")
    ).where(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(F.min("_category").alias("_category"))


def categorize(awards: DataFrame, categories: DataFrame, default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Add ``category``: the lower-cased category of the first programme
    element (keys compared trimmed and lower-cased; smallest non-null on
    repeats), else ``default``."""
    lookup = _category_lookup(categories)
    out = awards.join(lookup, F.lower(strip("ProgramElement1_Text")) == F.col("_key"), "left")
    return out.withColumn("category", F.coalesce(F.col("_category"), F.lit(default))).drop("_key", "_category")


def programme_category(spark: SparkSession, data_dir: str, default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Programme category of each award from its first programme element."""
    out = categorize(read_awards(spark, data_dir, ["ProgramElement1_Text"]), read_table(spark, data_dir, "program_categories"), default)
    return out.select("AwardID", "ProgramElement1_Text", "category")


def portfolios(awards: DataFrame, categories: DataFrame) -> DataFrame:
    """Per person (non-blank NSF_ID): ``categories`` (sorted distinct
    categories of their awards, 'other' counting as research), ``portfolio``
    (joined by ', '), ``awards``, and the earliest effective / latest
    amendment dates of their awards."""
    cat = categorize(awards, categories).withColumn(
        "category", F.when(F.col("category") == "other", F.lit(DEFAULT_CATEGORY)).otherwise(F.col("category"))
    )
    rows = person_rows(cat, keep=("category", "AwardEffectiveDate", "MaxAmdLetterDate"))
    per = rows.groupBy("NSF_ID").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count_distinct("AwardID").alias("awards"),
        F.min(parse_date("AwardEffectiveDate")).alias("first_start"),
        F.max(parse_date("MaxAmdLetterDate")).alias("last_amendment"),
    )
    return per.withColumn("portfolio", F.array_join("categories", ", "))


def _portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolios(read_awards(spark, data_dir, PORTFOLIO_FIELDS), read_table(spark, data_dir, "program_categories"))


def investigator_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investigator's sorted programme categories as one text."""
    return _portfolios(spark, data_dir).select("NSF_ID", "portfolio", "awards")


def keyword_counts(people: DataFrame) -> DataFrame:
    """Portfolios mentioning sbir, sttr and i-corps as substrings; research
    is the number of portfolios minus those three counts."""
    keywords = PROGRAMME_TYPES[:3]
    one = people.agg(
        F.count("*").alias("_all"),
        *[F.count_if(F.col("portfolio").contains(k)).alias(k) for k in keywords],
    )
    one = one.withColumn(DEFAULT_CATEGORY, F.col("_all") - sum((F.col(k) for k in keywords[1:]), F.col(keywords[0])))
    return one.unpivot([], PROGRAMME_TYPES, "keyword", "people")


def programme_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many investigator portfolios mention each programme keyword."""
    return keyword_counts(_portfolios(spark, data_dir))


def _holds(t: str) -> Column:
    return F.array_contains("categories", t)


def _pairs() -> list[tuple[str, str]]:
    return [(a, b) for a in PROGRAMME_TYPES for b in PROGRAMME_TYPES if a != b]


def pair_counts(people: DataFrame) -> DataFrame:
    """People holding both types of each ordered pair, in one aggregation."""
    aggs = [F.count_if(_holds(a) & _holds(b)).alias(f"{a}|{b}") for a, b in _pairs()]
    one = people.agg(*aggs)
    long = one.unpivot([], [f"{a}|{b}" for a, b in _pairs()], "_pair", "people")
    return long.select(
        F.split_part("_pair", F.lit("|"), F.lit(1)).alias("from_type"),
        F.split_part("_pair", F.lit("|"), F.lit(2)).alias("to_type"),
        "people",
    )


def programme_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered pair of programme types, investigators holding both."""
    return pair_counts(_portfolios(spark, data_dir))


def with_span(people: DataFrame) -> DataFrame:
    """Add ``span`` (years from first start to last amendment) and ``bucket``."""
    return people.withColumn("span", years_between("last_amendment", "first_start")).withColumn(
        "bucket", bucket(F.col("span"))
    )


DURATION_BUCKETS = ["0-2", "2-5", "5-10", "10-15"]


def pairs_by_duration(people: DataFrame) -> DataFrame:
    """People holding both types of each ordered pair, per span bucket;
    empty buckets give 0. Aggregates per bucket, then fills the fixed grid."""
    spans = with_span(people).where(F.col("bucket").isNotNull())
    aggs = [F.count_if(_holds(a) & _holds(b)).alias(f"{a}|{b}") for a, b in _pairs()]
    per_bucket = spans.groupBy("bucket").agg(*aggs)
    long = per_bucket.unpivot(["bucket"], [f"{a}|{b}" for a, b in _pairs()], "_pair", "people")
    spark = people.sparkSession
    grid = spark.createDataFrame(
        [(f"{a}|{b}", bk) for a, b in _pairs() for bk in DURATION_BUCKETS], "_pair string, bucket string"
    )
    out = grid.join(long, ["_pair", "bucket"], "left").fillna(0, subset=["people"])
    return out.select(
        F.split_part("_pair", F.lit("|"), F.lit(1)).alias("from_type"),
        F.split_part("_pair", F.lit("|"), F.lit(2)).alias("to_type"),
        "bucket",
        F.col("people").cast("bigint").alias("people"),
    )


def programme_pairs_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme pairs held by investigators, by span of their funded years."""
    return pairs_by_duration(_portfolios(spark, data_dir))


def consistent_people(awards: DataFrame, categories: DataFrame) -> DataFrame:
    """Portfolio, span and span bucket of each investigator whose id is never seen under two names."""
    inconsistent = name_conflicts(awards).select("NSF_ID").distinct()
    return with_span(portfolios(awards, categories).join(inconsistent, "NSF_ID", "left_anti"))


def analyse_programmes(people: DataFrame) -> DataFrame:
    """All counts of the programme analysis in one table.

    ``measure`` is ``keyword`` (people whose portfolio mentions ``from_type``),
    ``pair`` (people who hold both types) or ``pair by duration`` (the same
    within a span ``bucket``); ``people`` is the count. People are first counted
    by portfolio and bucket, and everything else derives from these few rows.
    """
    groups = people.groupBy("portfolio", "categories", "bucket").agg(F.count("*").alias("n"))
    text = lambda value: F.lit(value).cast("string")

    def row(measure: str, first: str, second: str | None, span: str | None, counts: Column) -> Column:
        return F.struct(
            text(measure).alias("measure"), text(first).alias("from_type"), text(second).alias("to_type"), text(span).alias("bucket"),
            F.when(counts, F.col("n")).otherwise(0).alias("people"),
        )

    rows = [row("keyword", k, None, None, F.col("portfolio").contains(k)) for k in PROGRAMME_TYPES]
    for a, b in _pairs():
        rows.append(row("pair", a, b, None, _holds(a) & _holds(b)))
        rows += [row("pair by duration", a, b, span, _holds(a) & _holds(b) & (F.col("bucket") == span)) for span in DURATION_BUCKETS]
    keys = ("measure", "from_type", "to_type", "bucket")
    return groups.select(F.inline(F.array(*rows))).groupBy(*keys).agg(F.sum("people").alias("people")).orderBy(*keys)


def programme_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords, programme pairs and durations over all consistent investigators."""
    awards = read_awards(spark, data_dir, PORTFOLIO_FIELDS)
    return analyse_programmes(consistent_people(awards, read_table(spark, data_dir, "program_categories")))
