"""Regional award report and dashboard statistics.

The regional report filters awards by city list or school patterns first,
so everything after the filter (grant counts per lead, the unpivot, the
sort) runs on the selected awards only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.columns import parse_date, to_money
from grantlake.sources.landing import read_awards

# Default selection of the regional report: institution cities, and
# regular expressions matched against institution names ignoring case.
DEFAULT_CITIES = ["Lorsel", "Wilcor Elmar"]
DEFAULT_SCHOOLS = [r"^University of Drabra", r"Institute of Technology$"]

# Accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.25, 0.5, 0.75, 0.9]


def in_region(cities: list[str], schools: list[str]) -> Column:
    """Upper-cased city in the upper-cased list, or name matches a school
    pattern ignoring case; null matches nothing."""
    city = F.upper("Institution_City").isin([c.upper() for c in cities])
    school = F.lit(False)
    for pattern in schools:
        school = school | F.col("Institution_Name").rlike(f"(?i){pattern}")
    return F.coalesce(city, F.lit(False)) | F.coalesce(school, F.lit(False))


def region_report(awards: DataFrame, cities: list[str], schools: list[str]) -> DataFrame:
    """Kept awards with each lead's grant count among them, one row per
    award and investigator slot 1..3, sorted by institution, lead grants
    (descending), lead last name, effective date and slot."""
    lead = F.get(F.col("Investigators"), 0)
    kept = awards.where(in_region(cities, schools)).select(
        "AwardID", "Institution_Name", "Institution_City", "AwardEffectiveDate", "Investigators",
        lead.getField("FirstName").alias("_lead_first"), lead.getField("LastName").alias("_lead_last"),
    )
    grants = (
        kept.where(F.col("_lead_first").isNotNull() & F.col("_lead_last").isNotNull())
        .groupBy("_lead_first", "_lead_last")
        .agg(F.count("*").alias("lead_grants"))
    )
    with_counts = kept.join(grants, ["_lead_first", "_lead_last"], "left")
    slots = F.array(
        *[
            F.struct(
                F.lit(n).alias("Investigator_Number"),
                *[
                    F.get(F.col("Investigators"), n - 1).getField(f).alias(f"Investigator_{f}")
                    for f in ("FirstName", "LastName", "EmailAddress")
                ],
            )
            for n in (1, 2, 3)
        ]
    )
    out = with_counts.select(
        "AwardID", "Institution_Name", "Institution_City", "AwardEffectiveDate", "lead_grants", "_lead_last",
        F.inline(slots),
    )
    return out.orderBy(
        F.col("Institution_Name").asc_nulls_last(),
        F.col("lead_grants").desc_nulls_last(),
        F.col("_lead_last").asc_nulls_last(),
        parse_date("AwardEffectiveDate").asc_nulls_last(),
        "Investigator_Number",
        "AwardID",
    ).select(
        "AwardID", "Institution_Name", "Institution_City", "AwardEffectiveDate", "lead_grants",
        F.col("Investigator_Number").cast("int").alias("Investigator_Number"),
        "Investigator_FirstName", "Investigator_LastName", "Investigator_EmailAddress",
    )


def regional_report(
    spark: SparkSession, data_dir: str, cities: list[str] | None = None, schools: list[str] | None = None
) -> DataFrame:
    """Awards in listed cities or at listed schools, one row per investigator slot."""
    return region_report(
        read_awards(spark, data_dir, ["Institution_Name", "Institution_City", "AwardEffectiveDate", "Investigators"]),
        DEFAULT_CITIES if cities is None else cities,
        DEFAULT_SCHOOLS if schools is None else schools,
    )


def amount_quantiles(awards: DataFrame) -> DataFrame:
    """Per directorate (null is a group): exact count of numeric amounts and
    approximate quartiles and 90th percentile (Greenwald-Khanna sketches
    merged across tasks; rank error at most n / QUANTILE_ACCURACY)."""
    amounts = awards.select(
        F.col("Directorate_Abbreviation").alias("directorate"), to_money("AwardAmount").cast("double").alias("amount")
    ).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", QUANTILES, QUANTILE_ACCURACY)
    per = amounts.groupBy("directorate").agg(F.count("*").alias("n"), q.alias("_q"))
    return per.select(
        "directorate", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])]
    )


def approx_award_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of award amounts per directorate."""
    return amount_quantiles(read_awards(spark, data_dir, ["Directorate_Abbreviation", "AwardAmount"]))
