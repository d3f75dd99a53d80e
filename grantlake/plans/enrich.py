"""The enriched award table: the cleaning chain every downstream report of
an award team starts from.

In order, over the current awards (one row per award id):

1. institution key and clean name (trimmed UEI, else the raw name);
2. ZIP normalised to five characters and checked against the postal list;
3. city and state corrected from the hand-made correction sheet, else
   lower-cased;
4. gaps in the nine address fields of the institution and the place of
   performance filled in two passes: the most frequent value among awards of
   the same UEI, then of the same institution name;
5. hand-coded I-Corps and small-business flags, and the flags read from
   the title (prefixed ``title_`` so the two sets never clash);
6. the award's investigators, one row per award and investigator, an award
   without investigators kept once.

Every lookup is reduced to one row per key, and adaptive execution picks its
join. The two imputation passes are grouped aggregations combined map-side,
and the awards of heavy institutions are spread over tasks to be filled. The investigator join is an outer explode of the
award's own array and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.columns import is_blank, strip, to_money
from grantlake.operators.aggregate import group_mode
from grantlake.plans.awards import title_flags, with_investigators
from grantlake.plans.institutions import ALL_ADDRESS_FIELDS, KEY_FIELDS, check_zips, correct_city_state, fill_addresses, institution_key
from grantlake.plans.programmes import ICORPS_FLAGS, SMALLBIZ_FLAGS, SHEETS, merge_flags
from grantlake.sources.landing import read_awards
from grantlake.sources.storage import shared_dir
from grantlake.sources.tables import read_table

# Address columns filled by the two imputation passes; the institution's city, state and ZIP are cleaned before.
IMPUTED = [f"{f}_C" for f in ALL_ADDRESS_FIELDS]
CLEANED = ["Institution_City", "Institution_State", "Institution_Zip"]

# Award fields that the chain reads.
ENRICH_FIELDS = [
    *KEY_FIELDS, "AwardTitle", "AwardAmount", *ALL_ADDRESS_FIELDS, "Investigators",
]

TITLE_FLAGS = [f"title_{f}" for f in SMALLBIZ_FLAGS]

ENRICHED_COLUMNS = [
    "AwardID", "Year", "AwardTitle", "AwardAmount", "Amount", "Institution_Name", "Institution_OrgUEINum_C",
    "Institution_Name_C", *IMPUTED, "zip5", "zip_padded", "valid_zip", *ICORPS_FLAGS, *SMALLBIZ_FLAGS,
    *TITLE_FLAGS, "PI_num", "FirstName", "LastName", "EmailAddress", "NSF_ID",
]


def enrich_awards_only(
    awards: DataFrame,
    postal_codes: DataFrame,
    corrections: DataFrame,
    sheets: dict[str, DataFrame],
) -> DataFrame:
    """Steps 1 to 5 of the chain over stored ``awards``: one enriched row per
    award, with the award's ``Investigators`` array still nested."""
    keyed = awards.withColumn("Institution_OrgUEINum_C", institution_key()).where(
        F.col("Institution_OrgUEINum_C").isNotNull()
    )
    keyed = keyed.withColumn(
        "Institution_Name_C",
        F.when(is_blank("Institution_Name"), F.col("Institution_OrgUEINum_C")).otherwise(strip("Institution_Name")),
    ).withColumn("Amount", to_money("AwardAmount"))
    zipped = check_zips(keyed, postal_codes).withColumnRenamed("valid", "valid_zip")
    corrected = correct_city_state(zipped, corrections).withColumn("Institution_Zip_C", F.col("zip5"))
    corrected = corrected.withColumns({f"{f}_C": F.col(f) for f in ALL_ADDRESS_FIELDS if f not in CLEANED})
    filled = fill_addresses(corrected, awards, IMPUTED)
    flagged = merge_flags(filled, sheets)
    return flagged.select("*", *title_flags(F.col("AwardTitle"), prefix="title_"))


def enrich(
    awards: DataFrame,
    postal_codes: DataFrame,
    corrections: DataFrame,
    sheets: dict[str, DataFrame],
) -> DataFrame:
    """The enriched award table (``ENRICHED_COLUMNS``), one row per award
    and investigator."""
    flagged = enrich_awards_only(awards, postal_codes, corrections, sheets)
    out = with_investigators(flagged, ("FirstName", "LastName", "EmailAddress", "NSF_ID"))
    return out.select(*ENRICHED_COLUMNS)


def institution_profiles(enriched_awards: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per institution key of award-level enriched rows: funding total and
    count of numeric amounts, awards, the most frequent clean name,
    corrected city and state (ties to the smallest), the share of awards
    with a valid ZIP, awards flagged for a small-business programme by the
    coded sheets or the title, and the research tier.

    Modes are two-stage counts per (key, value), so the institution holding
    a tenth of all awards sends one partial row per task and value.
    """
    key = "Institution_OrgUEINum_C"
    totals = enriched_awards.groupBy(key).agg(
        F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(18,2)").alias("Sum"),
        F.count("Amount").alias("Count"),
        F.count("*").alias("awards"),
        F.avg(F.col("valid_zip").cast("double")).alias("valid_zip_share"),
        F.count_if(
            (F.col("sbir") + F.col("sttr") + F.col("title_sbir") + F.col("title_sttr")) > 0
        ).alias("small_business_awards"),
    )
    modes = None
    for col, out in (("Institution_Name_C", "name"), ("Institution_City_C", "city"), ("Institution_State_C", "state")):
        m = group_mode(enriched_awards, [key], col, out)
        modes = m if modes is None else modes.join(m, key, "full")
    tier = tiers.select(F.col("Institution_OrgUEINum").alias(key), "Research")
    tier = tier.groupBy(key).agg(F.min("Research").alias("Research"))
    out = totals.join(modes, key, "left").join(tier, key, "left")
    return out.select(
        F.col(key).alias("institution_key"), "name", "city", "state", "Sum", "Count", "awards",
        "valid_zip_share", "small_business_awards", "Research",
    )


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The awards' few fields that the chain reads, kept because it reads them twice: for its rows and for the fill values."""
    shared_dir(spark)
    return read_awards(spark, data_dir, ENRICH_FIELDS).checkpoint()


def institution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding, usual name and place, ZIP quality, small-business awards and
    research tier of each institution, after the whole cleaning chain."""
    enriched = enrich_awards_only(
        _parsed(spark, data_dir),
        read_table(spark, data_dir, "postal_codes"),
        read_table(spark, data_dir, "corrections"),
        {name: read_table(spark, data_dir, name) for name in SHEETS},
    )
    return institution_profiles(enriched, read_table(spark, data_dir, "research_tiers"))


def enrich_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current awards with institution keys, ZIP check, corrections,
    imputed addresses, programme flags and their investigators."""
    return enrich(
        _parsed(spark, data_dir),
        read_table(spark, data_dir, "postal_codes"),
        read_table(spark, data_dir, "corrections"),
        {name: read_table(spark, data_dir, name) for name in SHEETS},
    )
