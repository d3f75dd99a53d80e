"""Remaining award reports against plain-Python versions, and the laws
the stored award table must keep."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from grantlake.plans import awards, institutions, people, quality
from grantlake.sources.landing import landed_documents


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_locations_zips_durations(spark, folder):
    cur = brute.current(folder)
    loc = Counter((a["Institution_City"], a["Institution_State"]) for a in cur)
    got = {(r["city"], r["state"]): (r["location"], r["awards"]) for r in institutions.unique_locations(spark, folder).collect()}
    assert got == {(c, s): (None if c is None or s is None else f"{c}, {s}", n) for (c, s), n in loc.items()}
    zips = Counter(a["Institution_Zip"] for a in cur if a["Institution_Zip"] is not None)
    got = [(r["zip"], r["awards"]) for r in institutions.zip_frequencies(spark, folder).collect()]
    assert got == sorted(zips.items(), key=lambda kv: (-kv[1], kv[0]))
    dur = {r["AwardID"]: r for r in awards.award_durations(spark, folder).collect()}
    for a in cur:
        s, e = brute.us_date(a["AwardEffectiveDate"]), brute.us_date(a["MaxAmdLetterDate"])
        years = None if s is None or e is None else (e - s).days / 365.25
        assert dur[a["AwardID"]]["years"] == pytest.approx(years) if years is not None else dur[a["AwardID"]]["years"] is None
        assert dur[a["AwardID"]]["start_year"] == (s.year if s else None)


def test_name_conflicts_and_emails(spark, folder):
    pairs = defaultdict(set)
    emails = set()
    for a in brute.current(folder):
        for i in a["investigators"]:
            if i["EmailAddress"] is not None:
                emails.add(i["EmailAddress"])
            if brute.blank(i["NSF_ID"]) or i["FirstName"] is None or i["LastName"] is None:
                continue
            pairs[(i["NSF_ID"], f"{i['FirstName']} {i['LastName']}".lower())].add(a["AwardID"])
    names = Counter(p for p, _ in pairs)
    want = {k: len(v) for k, v in pairs.items() if names[k[0]] >= 2}
    got = {(r["NSF_ID"], r["name"]): r["awards"] for r in people.person_name_conflicts(spark, folder).collect()}
    assert got == want
    assert {r["email"] for r in people.email_domain_checks(spark, folder).collect()} == emails


def test_null_reports(spark, folder):
    cur = brute.current(folder)
    prof = {r["column"]: r for r in quality.null_profile(spark, folder).collect()}
    for f in ("AwardTitle", "AwardAmount", "Institution_City", "Institution_Zip"):
        n = sum(a[f] is None for a in cur)
        assert (prof[f]["nulls"], prof[f]["rows"], prof[f]["full"], prof[f]["type"]) == (n, len(cur), n == 0, "string")
    assert prof["Year"]["type"] == "int"
    by_year = defaultdict(lambda: [0, 0])
    for a in cur:
        if a["Year"] >= 2000:
            by_year[a["Year"]][0] += 1
            for n in range(3):
                inv = a["investigators"][n] if n < len(a["investigators"]) else {}
                by_year[a["Year"]][1] += sum(inv.get(f) is None for f in ("FirstName", "LastName", "EmailAddress", "NSF_ID"))
    got = {r["Year"]: (r["awards"], r["null_cells"], r["cells"]) for r in quality.null_cells_by_year(spark, folder).collect()}
    assert got == {y: (n, c, 12 * n) for y, (n, c) in by_year.items()}


def test_entity_clusters(spark, folder):
    import re

    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a in brute.current(folder):
        u = None if brute.blank(a["Institution_OrgUEINum"]) else ("uei", a["Institution_OrgUEINum"].strip())
        n = None if brute.blank(a["Institution_Name"]) else ("name", re.sub(r"\s+", " ", a["Institution_Name"].strip().lower()))
        for node in (u, n):
            if node is not None:
                parent.setdefault(node, node)
        if u and n:
            union(u, n)
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    want = {}
    for members in comps.values():
        ueis = sorted(v for k, v in members if k == "uei")
        for k, v in members:
            want[(k, v)] = (ueis[0] if ueis else v, len(ueis))
    got = {(r["kind"], r["value"]): (r["entity"], r["size"]) for r in institutions.institution_entity_clusters(spark, folder).collect()}
    assert got == want


def test_upsert_is_order_free_and_idempotent(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/award_docs.parquet")
    names = sorted(r[0] for r in docs.select("archive").distinct().collect())
    groups = [names[i::3] for i in range(3)]
    store_a, store_b = str(tmp_path / "a"), str(tmp_path / "b")
    part = lambda group: landed_documents(docs.where(F.col("archive").isin(group)), awards.STORE_FIELDS)
    for group in groups:
        awards.merge_into_store(spark, store_a, part(group))
    for group in [*reversed(groups), groups[0]]:
        awards.merge_into_store(spark, store_b, part(group))
    a = sorted(awards.current_table(spark.read.parquet(store_a)).collect())
    b = sorted(awards.current_table(spark.read.parquet(store_b)).collect())
    assert a == b
    want = {x["AwardID"]: x for x in brute.current(folder)}
    paths = defaultdict(set)
    for d in brute.landed_documents(folder):
        paths[d["AwardID"]].add(d["member_path"])
    assert {r["AwardID"]: (r["source_path"], r["versions"]) for r in a} == {
        k: (v["member_path"], len(paths[k])) for k, v in want.items()
    }
