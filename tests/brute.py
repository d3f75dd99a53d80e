"""Plain-Python versions of the award jobs, for checking the Spark plans.

Each document is parsed with ``xml.etree`` and every rule is applied row by
row with dictionaries, the slow and obvious way. Only for small tables.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def archive_year(archive: str):
    stem = archive.split(".", 1)[0]
    return int(stem) if re.fullmatch(r"[0-9]+", stem) else None


def _text(node, path: str):
    cur = node
    for seg in path.split("/"):
        m = re.fullmatch(r"([^\[]+)(?:\[(\d+)\])?", seg)
        found = cur.findall(m.group(1)) if cur is not None else []
        idx = int(m.group(2) or 0)
        if len(found) <= idx:
            return None
        cur = found[idx]
    return cur.text or "" if len(cur) == 0 else (cur.text or "")


def parse(xml: str):
    """The first Award element of a document, or None when the text is not
    well-formed or holds no Award below its root."""
    try:
        root = ET.fromstring(xml.encode("utf-8")) if xml else None
    except ET.ParseError:
        return None
    if root is None:
        return None
    return root.find("Award")


INV = ["FirstName", "LastName", "EmailAddress", "NSF_ID", "RoleCode"]
FIELDS = {
    "AwardID": "AwardID", "AwardTitle": "AwardTitle", "AwardAmount": "AwardAmount",
    "AwardEffectiveDate": "AwardEffectiveDate", "MaxAmdLetterDate": "MaxAmdLetterDate",
    "AwardExpirationDate": "AwardExpirationDate",
    "Institution_Name": "Institution/Name", "Institution_City": "Institution/CityName",
    "Institution_State": "Institution/StateName", "Institution_Zip": "Institution/ZipCode",
    "Institution_OrgUEINum": "Institution/ORG_UEI_NUM", "ProgramElement1_Text": "ProgramElement[0]/Text",
    "Directorate_Abbreviation": "Organization/Directorate/Abbreviation", "AbstractNarration": "AbstractNarration",
    "Institution_Country": "Institution/CountryName", "Institution_StreetAddress1": "Institution/StreetAddress",
    "Performance_Institution_City": "Performance_Institution/CityName",
    "Performance_Institution_State": "Performance_Institution/StateName",
    "Performance_Institution_Zip": "Performance_Institution/ZipCode",
    "Performance_Institution_StreetAddress": "Performance_Institution/StreetAddress",
}


def record(row: dict) -> dict:
    """A landed row, parsed (``ok`` is False when its xml is no award)."""
    award = parse(row["xml"])
    rec = {"member_path": row["member_path"], "archive": row["archive"], "landed_at": row["landed_at"],
           "Year": archive_year(row["archive"]), "ok": award is not None}
    if award is not None:
        for name, p in FIELDS.items():
            rec[name] = _text(award, p)
        rec["investigators"] = [{f: _text(i, f) for f in INV} for i in award.findall("Investigator")]
        rec["obligations"] = [o.text or "" for o in award.findall("FUND_OBLG")]
        rec["element_texts"] = [_text(e, "Text") for e in award.findall("ProgramElement")]
    return rec


def members(folder: str) -> dict[str, dict]:
    """Latest landing per member_path, parsed (``award`` is None when bad)."""
    best: dict[str, dict] = {}
    for row in table(folder, "award_docs"):
        cur = best.get(row["member_path"])
        if cur is None or row["landed_at"] > cur["landed_at"]:
            best[row["member_path"]] = row
    return {path: record(row) for path, row in best.items()}


def documents(folder: str) -> list[dict]:
    return [m for m in members(folder).values() if m["ok"] and m["Year"] is not None]


def landed_documents(folder: str) -> list[dict]:
    """Every row that parses and comes from an integer-year archive."""
    return [r for row in table(folder, "award_docs") if (r := record(row))["ok"] and r["Year"] is not None]


def current(folder: str) -> list[dict]:
    """Per AwardID the document of the greatest year, then latest landing."""
    best: dict[str, dict] = {}
    for d in landed_documents(folder):
        cur = best.get(d["AwardID"])
        key = (d["Year"], d["landed_at"], d["member_path"])
        if cur is None or key > (cur["Year"], cur["landed_at"], cur["member_path"]):
            best[d["AwardID"]] = d
    return list(best.values())


def strip(s):
    return None if s is None else s.strip()


def blank(s):
    return s is None or s.strip() == ""


def inst_key(a):
    return a["Institution_Name"] if blank(a["Institution_OrgUEINum"]) else a["Institution_OrgUEINum"].strip()


def money(s):
    if s is None:
        return None
    try:
        v = Decimal(s.strip())
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    if abs(v) >= Decimal(10) ** 16:
        return None
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def mode(values):
    c = Counter(v for v in values if v is not None)
    if not c:
        return None
    return min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0]


def institution_summary(folder):
    groups = defaultdict(list)
    for a in current(folder):
        k = inst_key(a)
        if k is None:
            continue
        clean = k if blank(a["Institution_Name"]) else a["Institution_Name"].strip()
        groups[k].append((clean, money(a["AwardAmount"])))
    out = {}
    for k, rows in groups.items():
        amounts = [m for _, m in rows if m is not None]
        out[k] = (sum(amounts, Decimal("0.00")), len(amounts), mode([c for c, _ in rows]))
    return out


def domain_main(e):
    if e is None or "@" not in e:
        return None
    after = e.split("@")[1]
    return ".".join(after.split(".")[-2:])


def us_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
