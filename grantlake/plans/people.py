"""Investigator reports over the current awards.

A person is an investigator's NSF_ID. Awards per person are heavy-tailed,
so per-person results are grouped aggregations (combined map-side); the
contact list keeps the newest award per address with ``max_by`` rather
than a sort-based window for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.columns import final_extension, is_blank, main_domain, parse_date, valid_email
from grantlake.operators.graph import bipartite_components
from grantlake.sources.landing import read_awards
from grantlake.sources.tables import read_table

# Relative standard error of the distinct-investigator sketch: log2 of its
# register count (2^14 registers, about 0.8% standard error).
SKETCH_LG_K = 14


def investigator_rows(awards: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per award and Investigator element: AwardID, ``keep``
    columns, PI_num (1-based), FirstName, LastName, EmailAddress, NSF_ID."""
    out = awards.select("AwardID", *keep, F.posexplode("Investigators").alias("_pos", "_inv"))
    return out.select(
        "AwardID",
        *keep,
        (F.col("_pos") + 1).cast("int").alias("PI_num"),
        *[F.col(f"_inv.{f}").alias(f) for f in ("FirstName", "LastName", "EmailAddress", "NSF_ID")],
    )


def person_rows(awards: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Investigator rows with a non-null, non-blank NSF_ID."""
    return investigator_rows(awards, keep).where(~is_blank("NSF_ID"))


def person_award_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards per investigator id, and how many of them they lead."""
    rows = person_rows(read_awards(spark, data_dir, ["Investigators"]))
    return (
        rows.groupBy("NSF_ID")
        .agg(
            F.count_distinct("AwardID").alias("awards"),
            F.count_distinct(F.when(F.col("PI_num") == 1, F.col("AwardID"))).alias("lead_awards"),
        )
        .orderBy(F.col("awards").desc(), "NSF_ID")
    )


def name_conflicts(awards: DataFrame) -> DataFrame:
    """(NSF_ID, lower-cased 'First Last') pairs of ids seen with two or
    more distinct names, with the number of awards of each pair."""
    rows = person_rows(awards).select(
        "NSF_ID", "AwardID", F.lower(F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName"))).alias("name")
    ).where(F.col("name").isNotNull())
    pairs = rows.groupBy("NSF_ID", "name").agg(F.count_distinct("AwardID").alias("awards"))
    multi = pairs.groupBy("NSF_ID").agg(F.count("*").alias("_names")).where(F.col("_names") >= 2)
    return pairs.join(multi, "NSF_ID").select("NSF_ID", "name", "awards")


def person_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investigator ids recorded under more than one name."""
    return name_conflicts(read_awards(spark, data_dir, ["Investigators"]))


def email_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main domain, final extension and syntax check of each distinct e-mail."""
    emails = investigator_rows(read_awards(spark, data_dir, ["Investigators"])).select(F.col("EmailAddress").alias("email"))
    emails = emails.where(F.col("email").isNotNull()).distinct()
    return emails.select(
        "email",
        main_domain("email").alias("main_domain"),
        final_extension("email").alias("extension"),
        valid_email("email").alias("valid"),
    )


def contacts(awards: DataFrame, allowed: DataFrame, after_year: int = 2015) -> DataFrame:
    """Contact list: per exact e-mail its newest award (Year, effective
    date, AwardID), kept only if that award is after ``after_year`` at an
    allowed institution, and the address is valid with an allowed domain."""
    rows = investigator_rows(awards, keep=("Year", "AwardEffectiveDate", "Institution_Name")).where(
        F.col("EmailAddress").isNotNull()
    )
    order = F.struct(
        F.col("Year"), parse_date("AwardEffectiveDate").alias("d"), F.col("AwardEffectiveDate"), F.col("AwardID"),
        F.col("PI_num"),
    )
    payload = F.struct("Year", "AwardID", "FirstName", "LastName", "Institution_Name")
    newest = rows.groupBy(F.col("EmailAddress").alias("Email")).agg(F.max_by(payload, order).alias("_n"))
    newest = newest.select("Email", "_n.*").where(F.col("Year") > F.lit(after_year))
    names = allowed.select(F.col("Institution_Name").alias("_name")).distinct()
    domains = allowed.select(F.lower("email_domain").alias("_domain")).distinct()
    out = newest.join(names, F.col("Institution_Name") == F.col("_name"), "left_semi").where(valid_email("Email"))
    out = out.join(domains, final_extension("Email") == F.col("_domain"), "left_semi")
    return out.select("Email", "FirstName", "LastName", "Institution_Name", "Year", "AwardID")


def contact_table(spark: SparkSession, data_dir: str, after_year: int = 2015) -> DataFrame:
    """Recent investigators at allowed institutions with valid, allowed addresses."""
    return contacts(read_awards(spark, data_dir, ["Investigators", "AwardEffectiveDate", "Institution_Name"]), read_table(spark, data_dir, "allowed_institutions"), after_year)


def collaboration(awards: DataFrame) -> DataFrame:
    """People connected through shared awards: component (smallest NSF_ID),
    its number of people and of awards."""
    edges = person_rows(awards).select("NSF_ID", "AwardID").distinct()
    people, award_labels = bipartite_components(edges, "NSF_ID", "AwardID")
    size = people.groupBy("label").agg(F.count("*").alias("component_size"))
    n_awards = award_labels.groupBy("label").agg(F.count("*").alias("component_awards"))
    return (
        people.join(size, "label")
        .join(n_awards, "label")
        .select(F.col("node").alias("NSF_ID"), F.col("label").alias("component"), "component_size", "component_awards")
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of investigators linked through shared awards, transitively."""
    return collaboration(read_awards(spark, data_dir, ["Investigators"]))


def approx_distinct_investigators_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct investigators per award year, from mergeable HLL
    sketches (small counts are held exactly by the sketch)."""
    rows = person_rows(read_awards(spark, data_dir, ["Investigators"]), keep=("Year",))
    return rows.groupBy("Year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("NSF_ID", SKETCH_LG_K)).alias("investigators")
    )
