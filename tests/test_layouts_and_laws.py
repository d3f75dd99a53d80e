"""Layouts, lookups, duplicates, rerun safety and approximation bounds."""

import tempfile
from collections import Counter, defaultdict

import pytest

import brute
from grantlake.plans import awards, institutions, people, reports


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_wide_long_and_join(spark, folder):
    docs = {d["member_path"]: d for d in brute.documents(folder)}
    wide = {r["source_path"]: r for r in awards.awards_wide(spark, folder).collect()}
    assert set(wide) == set(docs)
    long = defaultdict(dict)
    for r in awards.investigators_long(spark, folder).collect():
        long[r["source_path"]][r["Investigator_Number"]] = r
    for path, d in docs.items():
        for n in range(1, 4):
            inv = d["investigators"][n - 1] if n <= len(d["investigators"]) else None
            assert wide[path][f"Investigator{n}_NSFID"] == (inv["NSF_ID"] if inv else None)
            filled = inv is not None and any(inv[f] is not None for f in ("FirstName", "LastName", "EmailAddress", "NSF_ID"))
            assert (n in long[path]) == filled
    joined = Counter(r["AwardID"] for r in awards.awards_with_investigators(spark, folder).collect())
    assert joined == Counter({a["AwardID"]: max(len(a["investigators"]), 1) for a in brute.current(folder)})


def test_corrections_and_dimension(spark, folder):
    sheet = defaultdict(list)
    for r in brute.table(folder, "corrections"):
        sheet[(r["Institution_Name"], r["Institution_City"].lower(), r["Institution_State"].lower())].append(
            (r["Corrected_City"], r["Corrected_State"])
        )
    got = {r["AwardID"]: (r["Institution_City_C"], r["Institution_State_C"]) for r in institutions.city_state_corrections(spark, folder).collect()}
    for a in brute.current(folder):
        n, c, s = a["Institution_Name"], a["Institution_City"], a["Institution_State"]
        key = None if None in (n, c, s) else (n, c.lower(), s.lower())
        if key in sheet:
            want = max(sheet[key], key=lambda t: tuple((x is not None, x or "") for x in t))
        else:
            want = (None if c is None else c.lower(), None if s is None else s.lower())
        assert got[a["AwardID"]] == want
    tiers = {r["Institution_OrgUEINum"]: r["Research"] for r in brute.table(folder, "research_tiers")}
    want = set()
    for a in brute.current(folder):
        u = brute.strip(a["Institution_OrgUEINum"])
        if u in tiers:
            want.add((u, brute.strip(a["Institution_Name"]), tiers[u]))
    got = [tuple(r) for r in institutions.institution_dimension(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_duplicate_rows(spark, folder):
    rows = [r for r in brute.table(folder, "award_docs")]
    parsed = [(r, brute.parse(r["xml"])) for r in rows]
    ok = [(r, brute._text(a, "AwardID")) for r, a in parsed if a is not None]
    counts = Counter(aid for _, aid in ok)
    want = Counter((r["member_path"], aid, counts[aid]) for r, aid in ok if counts[aid] >= 2)
    got = Counter((r["member_path"], r["AwardID"], r["copies"]) for r in awards.duplicate_award_rows(spark, folder).collect())
    assert got == want


def test_approximations_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    per_year = defaultdict(set)
    amounts = defaultdict(list)
    for a in brute.current(folder):
        for i in a["investigators"]:
            if not brute.blank(i["NSF_ID"]):
                per_year[a["Year"]].add(i["NSF_ID"])
        m = brute.money(a["AwardAmount"])
        if m is not None:
            amounts[a["Directorate_Abbreviation"]].append(float(m))
    got = {r["Year"]: r["investigators"] for r in people.approx_distinct_investigators_by_year(spark, folder).collect()}
    for y, ids in per_year.items():
        exact = len(ids)
        assert got[y] == exact if exact < 100 else abs(got[y] - exact) <= 0.05 * exact
    for r in reports.approx_award_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r["directorate"]])
        assert r["n"] == len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = q * len(values)
            lo = sum(v < r[name] for v in values)
            hi = sum(v <= r[name] for v in values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1
