"""Declared schemas of the landed tables, and a reader that uses them.

Every table is read with its schema declared rather than inferred, so that
identifiers stay text (leading zeros survive) and a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


API_FIELDS = [
    "id", "agency", "awardeeName", "awardeeCity", "awardeeStateCode", "awardeeZipCode", "ueiNumber",
    "date", "startDate", "expDate", "estimatedTotalAmt", "fundsObligatedAmt", "title", "abstractText",
    "pdPIName", "piFirstName", "piLastName", "piEmail", "coPDPI", "poName", "primaryProgram",
    "fundProgramName", "dirAbbr", "transType", "cfdaNumber", "perfCity", "perfStateCode", "perfZipCode",
    "feed",
]

SCHEMAS: dict[str, T.StructType] = {
    # One row per archive member as unpacked: path, archive name, document text, landing time.
    "award_docs": T.StructType(
        _strings("member_path", "archive", "xml") + [T.StructField("landed_at", T.TimestampType())]
    ),
    # The flat award feed, one row per award per pulled feed file.
    "api_awards": T.StructType(_strings(*API_FIELDS) + [T.StructField("pulled_at", T.TimestampType())]),
    # One row per pulled feed file: the bytes of a headered CSV file.
    "feed_files": T.StructType(
        [T.StructField("path", _S), T.StructField("pulled_at", T.TimestampType()), T.StructField("content", T.BinaryType())]
    ),
    # One row per landed ZIP file.
    "award_archives": T.StructType(
        [T.StructField("path", _S), T.StructField("landed_at", T.TimestampType()), T.StructField("content", T.BinaryType())]
    ),
    "icorps_coded": T.StructType(_strings("AwardID", "teams", "hub", "site", "node")),
    "smallbiz_coded": T.StructType(
        _strings("AwardID", "sbir", "sbir_1", "sbir_2", "sbir_e", "sttr", "sttr_1", "sttr_2", "sttr_e")
    ),
    "patent_assignees": T.StructType(
        _strings("patent_id", "ee_name", "ee_city", "ee_state", "ee_country")
        + [T.StructField("grant_date", T.DateType()), T.StructField("source_file", _S)]
    ),
    "corrections": T.StructType(
        _strings("Institution_Name", "Institution_City", "Institution_State", "Corrected_City", "Corrected_State")
    ),
    "postal_codes": T.StructType(_strings("ZipCode")),
    "research_tiers": T.StructType(_strings("Institution_OrgUEINum", "Institution_Name", "Research")),
    "program_categories": T.StructType(_strings("ProgramElement1_Text", "Category")),
    "scorecard": T.StructType(
        [T.StructField("UNITID", T.LongType())] + _strings("OPEID", "OPEID6", "INSTNM", "CITY", "STABBR", "ZIP")
    ),
    "allowed_institutions": T.StructType(_strings("Institution_Name", "email_domain")),
    "hub_roster": T.StructType(_strings("hub", "name", "alias")),
}

# Lookup sheets whose size does not grow with the award data; they are small
# enough to broadcast, and each join that does so checks it first.
LOOKUPS = (
    "corrections", "postal_codes", "research_tiers", "program_categories", "scorecard",
    "allowed_institutions", "hub_roster",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
