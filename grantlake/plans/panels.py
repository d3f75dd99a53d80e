"""Awards over time: money by fiscal year, institutions by year, and what
I-Corps investigators go on to win."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.columns import MONEY, blank_to_null, parse_date, strip, to_money
from grantlake.plans.institutions import KEY_FIELDS, institution_key
from grantlake.sources.landing import read_awards
from grantlake.sources.storage import shared_dir

FOLLOW_ON_SPANS = (1, 3, 5)


def title_mentions(*words: str) -> Column:
    """Whether the award title holds one of ``words``, ignoring case."""
    title = F.lower("AwardTitle")
    found = F.lit(False)
    for word in words:
        found = found | title.contains(word.lower())
    return F.coalesce(found, F.lit(False))


def is_icorps() -> Column:
    return title_mentions("I-Corps")


def is_small_business() -> Column:
    return title_mentions("SBIR", "STTR")


def person_ids() -> Column:
    """Distinct trimmed, non-blank investigator ids of an award."""
    return F.array_distinct(F.array_compact(F.transform("Investigators", lambda i: blank_to_null(i["NSF_ID"]))))


def fiscal_year_obligations(awards: DataFrame) -> DataFrame:
    """Money obligated per fiscal year and directorate.

    Every entry of ``Obligations`` that reads ``year~amount`` counts. Returns
    ``fiscal_year``, ``directorate`` (null if blank), ``obligated``, ``awards``
    and ``share`` of that fiscal year's money (null if that is 0).
    """
    entry = strip(F.col("entry"))
    entries = awards.select(
        "AwardID", blank_to_null("Directorate_Abbreviation").alias("directorate"), F.explode("Obligations").alias("entry")
    ).where(entry.rlike(r"\A[0-9]{4}~\S+\z"))
    entries = entries.select(
        F.substring(entry, 1, 4).cast("int").alias("fiscal_year"),
        "directorate",
        "AwardID",
        to_money(F.substring(entry, 6, 100)).alias("amount"),
    ).where("amount is not null")
    per = entries.groupBy("fiscal_year", "directorate").agg(
        F.sum("amount").cast(MONEY).alias("obligated"), F.count_distinct("AwardID").alias("awards")
    )
    year_total = F.sum("obligated").over(Window.partitionBy("fiscal_year")).cast("double")
    return per.withColumn("share", F.when(year_total != 0, F.col("obligated").cast("double") / year_total))


def obligations_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money obligated per fiscal year and directorate, from all obligation entries."""
    return fiscal_year_obligations(read_awards(spark, data_dir, ["Directorate_Abbreviation", "Obligations"]))


def year_panel(awards: DataFrame) -> DataFrame:
    """One row per institution and year, from its first award to the latest
    year of any award, with zeros for years without awards."""
    shared_dir(awards.sparkSession)
    rows = awards.select(
        institution_key().alias("institution_key"),
        "Year",
        to_money("AwardAmount").alias("amount"),
        is_icorps().alias("icorps"),
        is_small_business().alias("smallbiz"),
        F.posexplode_outer(person_ids()).alias("nth", "person"),
    )
    first = F.coalesce(F.col("nth") == 0, F.lit(True))  # an award counts once, its people each
    per = (
        rows.groupBy("institution_key", "Year")
        .agg(
            F.count_if(first).alias("awards"),
            F.coalesce(F.sum(F.when(first, F.col("amount"))), F.lit(0)).cast(MONEY).alias("total"),
            F.count_distinct("person").alias("investigators"),
            F.count_if(first & F.col("icorps")).alias("icorps_awards"),
            F.count_if(first & F.col("smallbiz")).alias("smallbiz_awards"),
        )
        .checkpoint()
    )
    latest = per.agg(F.max("Year")).first()[0]
    every = Window.partitionBy("institution_key")
    in_order = every.orderBy("Year")
    spans = per.where("institution_key is not null").select(
        "*",
        F.coalesce(F.lead("Year").over(in_order) - 1, F.lit(latest).cast("int")).alias("_until"),
        F.sum("total").over(in_order).cast(MONEY).alias("total_to_date"),
        F.min(F.when(F.col("icorps_awards") > 0, F.col("Year"))).over(every).alias("_entry"),
    )
    years = spans.withColumn("_year", F.explode(F.sequence("Year", "_until")))
    here = F.col("_year") == F.col("Year")
    counts = ("awards", "total", "investigators", "icorps_awards", "smallbiz_awards")
    return years.select(
        "institution_key",
        F.col("_year").alias("Year"),
        *[F.when(here, F.col(c)).otherwise(F.lit(0)).cast(MONEY if c == "total" else "bigint").alias(c) for c in counts],
        "total_to_date",
        (F.col("_year") - F.col("_entry")).alias("years_since_icorps"),
    )


def institution_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced panel of awards, money, people and programme entry by institution and year."""
    return year_panel(read_awards(spark, data_dir, [*KEY_FIELDS, "AwardAmount", "AwardTitle", "Investigators"]))


def follow_on(awards: DataFrame, spans: tuple[int, ...] = FOLLOW_ON_SPANS) -> DataFrame:
    """Per year of a first I-Corps award: its people, and how many of them win
    small-business awards before (``prior``), within each span, and ever after.
    A span that the awards don't cover to its end gives null."""
    shared_dir(awards.sparkSession)
    rows = awards.select("Year", is_icorps().alias("icorps"), is_small_business().alias("smallbiz"), F.explode_outer(person_ids()).alias("person"))
    # Awards without people stay as one group, as they count for the latest year. A set holds years only, so it is small.
    people = (
        rows.groupBy("person")
        .agg(
            F.min(F.when(F.col("icorps"), F.col("Year"))).alias("cohort"),
            F.collect_set(F.when(F.col("smallbiz"), F.col("Year"))).alias("years"),
            F.max("Year").alias("last"),
        )
        .checkpoint()
    )
    latest = F.lit(people.agg(F.max("last")).first()[0])
    won = lambda rule: F.count_if(F.exists("years", rule))
    after = lambda y: y > F.col("cohort")

    def within(n: int) -> Column:
        found = won(lambda y: after(y) & (y <= F.col("cohort") + n))
        return F.when(F.col("cohort") + n <= latest, found).alias(f"within_{n}")

    started = people.where("person is not null and cohort is not null")
    return started.groupBy("cohort").agg(
        F.count("*").alias("people"), won(lambda y: y <= F.col("cohort")).alias("prior"), *map(within, spans), won(after).alias("ever")
    )


def icorps_follow_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many investigators who start in I-Corps later win small-business awards."""
    return follow_on(read_awards(spark, data_dir, ["AwardTitle", "Investigators"]))


def monthly_funding(awards: DataFrame) -> DataFrame:
    """The active portfolio per directorate and month.

    An award runs from its effective to its expiration date, both included;
    one without two valid dates in order is left out. Returns ``directorate``
    (null if blank), ``month`` (its first day), the awards ``active`` in it,
    ``starting`` and ``ending``, and ``spending``: each amount spread evenly over
    the award's days. Awards without a numeric amount count, but spend nothing.
    """
    runs = awards.select(
        blank_to_null("Directorate_Abbreviation").alias("directorate"),
        parse_date("AwardEffectiveDate", iso=True).alias("start"),
        parse_date("AwardExpirationDate", iso=True).alias("end"),
        to_money("AwardAmount").cast("double").alias("amount"),
    ).where("start <= end")
    month = F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("interval 1 month")))
    spans = runs.withColumn("month", month)
    days = F.datediff(F.least("end", F.last_day("month")), F.greatest("start", "month")) + 1
    return spans.groupBy("directorate", "month").agg(
        F.count("*").alias("active"),
        F.count_if(F.trunc("start", "month") == F.col("month")).alias("starting"),
        F.count_if(F.trunc("end", "month") == F.col("month")).alias("ending"),
        F.coalesce(F.sum(F.col("amount") * days / (F.datediff("end", "start") + 1)), F.lit(0.0)).alias("spending"),
    )


def active_funding_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards running in each month and the money they spend in it, per directorate."""
    fields = ["AwardEffectiveDate", "AwardExpirationDate", "AwardAmount", "Directorate_Abbreviation"]
    return monthly_funding(read_awards(spark, data_dir, fields))
