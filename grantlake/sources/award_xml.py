"""Award documents: XML text to typed award rows.

Each landed member holds one ``<rootTag><Award>...</Award></rootTag>``
document. Parsing is done in the JVM by Spark's ``from_xml`` with a declared
schema; every element, leaf or container, is declared as an array so that a
repeated element keeps document order and "first matching element" is simply
index 0. Surrounding spaces are kept, so an absent element is null, an empty
one ``''`` and a padded one keeps its padding.

A member whose text is empty or not well-formed is caught by the permissive
parser's corrupt-record column; a well-formed document without an ``Award``
element is told apart by a null ``Award``. Both go to the quarantine, never
to the award table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Award table columns and the element path each is read from, below <Award>.
# A segment written Name[i] is the i-th (0-based) element of that name;
# other segments take the first one.
AWARD_FIELDS: list[tuple[str, str]] = [
    ("AwardID", "AwardID"),
    ("AwardTitle", "AwardTitle"),
    ("Agency", "AGENCY"),
    ("AwardEffectiveDate", "AwardEffectiveDate"),
    ("AwardExpirationDate", "AwardExpirationDate"),
    ("AwardTotalIntnAmount", "AwardTotalIntnAmount"),
    ("AwardAmount", "AwardAmount"),
    ("AbstractNarration", "AbstractNarration"),
    ("MinAmdLetterDate", "MinAmdLetterDate"),
    ("MaxAmdLetterDate", "MaxAmdLetterDate"),
    ("ARRAAmount", "ARRAAmount"),
    ("TRAN_TYPE", "TRAN_TYPE"),
    ("CFDA_NUM", "CFDA_NUM"),
    ("NSF_PAR_USE_FLAG", "NSF_PAR_USE_FLAG"),
    ("FUND_AGCY_CODE", "FUND_AGCY_CODE"),
    ("AWDG_AGCY_CODE", "AWDG_AGCY_CODE"),
    ("AwardInstrument", "AwardInstrument/Value"),
    ("Organization_Code", "Organization/Code"),
    ("Directorate_Abbreviation", "Organization/Directorate/Abbreviation"),
    ("Directorate_LongName", "Organization/Directorate/LongName"),
    ("Division_Abbreviation", "Organization/Division/Abbreviation"),
    ("Division_LongName", "Organization/Division/LongName"),
    ("ProgramOfficer_Name", "ProgramOfficer/SignBlockName"),
    ("ProgramOfficer_Email", "ProgramOfficer/PO_EMAI"),
    ("ProgramOfficer_Phone", "ProgramOfficer/PO_PHON"),
    ("Institution_Name", "Institution/Name"),
    ("Institution_City", "Institution/CityName"),
    ("Institution_State", "Institution/StateName"),
    ("Institution_Zip", "Institution/ZipCode"),
    ("Institution_Country", "Institution/CountryName"),
    ("Institution_Phone", "Institution/PhoneNumber"),
    ("Institution_StreetAddress1", "Institution/StreetAddress"),
    ("Institution_StreetAddress2", "Institution/StreetAddress2"),
    ("Institution_CongressDistrict", "Institution/CONGRESSDISTRICT"),
    ("Institution_CongressDistrictOrg", "Institution/CONGRESS_DISTRICT_ORG"),
    ("Institution_OrgUEINum", "Institution/ORG_UEI_NUM"),
    ("Institution_OrgLglBusName", "Institution/ORG_LGL_BUS_NAME"),
    ("Performance_Institution_Name", "Performance_Institution/Name"),
    ("Performance_Institution_City", "Performance_Institution/CityName"),
    ("Performance_Institution_State", "Performance_Institution/StateName"),
    ("Performance_Institution_Zip", "Performance_Institution/ZipCode"),
    ("Performance_Institution_StreetAddress", "Performance_Institution/StreetAddress"),
    ("Performance_Institution_CountryCode", "Performance_Institution/CountryCode"),
    ("Performance_Institution_Country", "Performance_Institution/CountryName"),
    ("Performance_Institution_CountryFlag", "Performance_Institution/CountryFlag"),
    ("Performance_Institution_CongressDistrict", "Performance_Institution/CONGRESSDISTRICT"),
    ("Performance_Institution_CongressDistrictPerf", "Performance_Institution/CONGRESS_DISTRICT_PERF"),
    ("ProgramElement1_Code", "ProgramElement[0]/Code"),
    ("ProgramElement1_Text", "ProgramElement[0]/Text"),
    ("ProgramElement2_Code", "ProgramElement[1]/Code"),
    ("ProgramElement2_Text", "ProgramElement[1]/Text"),
    ("ProgramElement3_Code", "ProgramElement[2]/Code"),
    ("ProgramElement3_Text", "ProgramElement[2]/Text"),
    ("ProgramReference_Code", "ProgramReference/Code"),
    ("ProgramReference_Text", "ProgramReference/Text"),
    ("Appropriation_Code", "Appropriation/Code"),
    ("Appropriation_Name", "Appropriation/Name"),
    ("Appropriation_SymbolID", "Appropriation/APP_SYMB_ID"),
    ("Fund_Code", "Fund/Code"),
    ("Fund_Name", "Fund/Name"),
    ("Fund_SymbolID", "Fund/FUND_SYMB_ID"),
    ("Fund_Obligation", "FUND_OBLG"),
]

# Children of each repeated <Investigator>, kept under their element names.
INVESTIGATOR_FIELDS: list[str] = [
    "FirstName", "LastName", "PI_MID_INIT", "PI_SUFX_NAME", "PI_FULL_NAME",
    "EmailAddress", "NSF_ID", "StartDate", "EndDate", "RoleCode",
]

# Children of each repeated <ProgramElement>.
PROGRAM_ELEMENT_FIELDS: list[str] = ["Code", "Text"]

# Names the investigator slots of the wide table use for the element names.
INVESTIGATOR_SLOT_NAMES: dict[str, str] = {
    "FirstName": "FirstName", "LastName": "LastName", "PI_MID_INIT": "MiddleInitial",
    "PI_SUFX_NAME": "Suffix", "PI_FULL_NAME": "FullName", "EmailAddress": "Email",
    "NSF_ID": "NSFID", "StartDate": "StartDate", "EndDate": "EndDate", "RoleCode": "RoleCode",
}

_SEGMENT = re.compile(r"^(?P<name>[^\[\]]+)(?:\[(?P<idx>\d+)\])?$")

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def _split(path: str) -> list[tuple[str, int]]:
    out = []
    for seg in path.split("/"):
        m = _SEGMENT.match(seg)
        out.append((m.group("name"), int(m.group("idx") or 0)))
    return out


# Names of the array columns, usable in a ``fields`` selection. Obligations
# (the text of every FUND_OBLG element) is only read when asked for.
ARRAY_FIELDS = ("Investigators", "ProgramElements", "Obligations")


def _chosen(fields) -> list[tuple[str, str]]:
    if fields is None:
        return AWARD_FIELDS
    wanted = set(fields) | {"AwardID"}
    return [(n, p) for n, p in AWARD_FIELDS if n in wanted]


def _tree(fields=None) -> dict:
    tree: dict = {}
    paths = [p for _, p in _chosen(fields)]
    if fields is None or "Investigators" in fields:
        paths += [f"Investigator/{f}" for f in INVESTIGATOR_FIELDS]
    if fields is None or "ProgramElements" in fields:
        paths += [f"ProgramElement/{f}" for f in PROGRAM_ELEMENT_FIELDS]
    if fields is not None and "Obligations" in fields:
        paths.append("FUND_OBLG")
    for p in paths:
        node = tree
        for name, _ in _split(p):
            node = node.setdefault(name, {})
    return tree


def _schema(tree: dict) -> T.StructType:
    fields = []
    for name, children in tree.items():
        if children:
            fields.append(T.StructField(name, T.ArrayType(_schema(children))))
        else:
            fields.append(T.StructField(name, T.ArrayType(T.StringType())))
    return T.StructType(fields)


def document_schema(fields=None) -> T.StructType:
    """Schema of one parsed document: the Award elements and the
    corrupt-record text. With ``fields`` (award column names, AwardID always
    included) only those elements are declared, so the parser skips the
    rest, abstracts included, instead of building them."""
    award = _schema(_tree(fields))
    return T.StructType([
        T.StructField("Award", T.ArrayType(award)),
        T.StructField("_corrupt_record", T.StringType()),
    ])


def _first(arr: Column, index: int = 0) -> Column:
    return F.get(arr, index)


def award_element() -> Column:
    """The first <Award> element of the parsed document column ``doc``."""
    return _first(F.col("doc.Award"))


def path_value(award: Column, path: str) -> Column:
    """Text of the first element at ``path`` below ``award``; null when absent."""
    node = award
    segs = _split(path)
    for name, idx in segs[:-1]:
        node = _first(node.getField(name), idx)
    name, idx = segs[-1]
    return _first(node.getField(name), idx)


def parse_documents(members: DataFrame, xml_col: str = "xml", fields=None) -> DataFrame:
    """Add ``doc`` (the parsed document) and ``status``: ``ok`` for a
    well-formed document with an Award element, ``no_award`` for a
    well-formed one without, ``malformed`` for empty or broken text.
    ``fields`` limits the declared elements (see ``document_schema``)."""
    parsed = members.withColumn("doc", F.from_xml(F.col(xml_col), document_schema(fields), XML_OPTIONS))
    status = (
        F.when(F.col("doc._corrupt_record").isNotNull() | F.col("doc").isNull(), F.lit("malformed"))
        .when(award_element().isNull(), F.lit("no_award"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("status", status)


def _investigators(award: Column) -> Column:
    def one(i: Column) -> Column:
        return F.struct(*[_first(i.getField(f)).alias(f) for f in INVESTIGATOR_FIELDS])

    return F.coalesce(F.transform(award.getField("Investigator"), one), F.array().cast(INVESTIGATORS_TYPE))


def _program_elements(award: Column) -> Column:
    def one(p: Column) -> Column:
        return F.struct(*[_first(p.getField(f)).alias(f) for f in PROGRAM_ELEMENT_FIELDS])

    return F.coalesce(F.transform(award.getField("ProgramElement"), one), F.array().cast(PROGRAM_ELEMENTS_TYPE))


INVESTIGATORS_TYPE = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in INVESTIGATOR_FIELDS]))
PROGRAM_ELEMENTS_TYPE = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in PROGRAM_ELEMENT_FIELDS]))


def award_columns(parsed: DataFrame, fields=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten parsed documents to award rows.

    Columns: ``member_path``, ``archive``, ``landed_at``, ``Year``,
    ``status``, the named fields of ``AWARD_FIELDS``, ``Investigators``
    (every investigator in document order) and ``ProgramElements`` (every
    programme element); only ``fields`` of them (AwardID always) when given.
    Fields are null for documents that did not parse. ``keep`` names further
    columns of ``parsed`` to keep.
    """
    award = award_element()
    cols = [
        *keep,
        F.col("member_path"),
        F.col("archive"),
        F.col("landed_at"),
        F.col("Year").cast("int").alias("Year"),
        F.col("status"),
    ]
    cols += [path_value(award, path).alias(name) for name, path in _chosen(fields)]
    if fields is None or "Investigators" in fields:
        cols.append(_investigators(award).alias("Investigators"))
    if fields is None or "ProgramElements" in fields:
        cols.append(_program_elements(award).alias("ProgramElements"))
    if fields is not None and "Obligations" in fields:
        cols.append(award.getField("FUND_OBLG").alias("Obligations"))
    return parsed.select(*cols)
