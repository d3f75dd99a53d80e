"""Reconciliation and programme reports against plain-Python versions."""

from collections import Counter, defaultdict

import pytest

import brute
from grantlake.plans import institutions, programmes, reconcile

FIELDS = [
    ("title", "title", "AwardTitle"), ("startDate", "startDate", "AwardEffectiveDate"),
    ("expDate", "expDate", "AwardExpirationDate"), ("fundsObligatedAmt", "fundsObligatedAmt", "AwardAmount"),
    ("awardeeCity", "awardeeCity", "Institution_City"), ("ueiNumber", "ueiNumber", "Institution_OrgUEINum"),
]


@pytest.fixture(params=["sf0.001", "odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def api_rows(folder):
    seen = {}
    for r in brute.table(folder, "api_awards"):
        seen[tuple(sorted((k, repr(v)) for k, v in r.items()))] = r
    best = {}
    for r in seen.values():
        key = (r["pulled_at"], r["feed"])
        if r["id"] not in best or key > (best[r["id"]]["pulled_at"], best[r["id"]]["feed"]):
            best[r["id"]] = r
    return best


def test_field_differences_and_summary(spark, folder):
    api = api_rows(folder)
    xml = {a["AwardID"]: a for a in brute.current(folder)}
    want = set()
    for aid in set(api) & set(xml):
        a, x = api[aid], xml[aid]
        for name, af, xf in FIELDS:
            if a[af] != x[xf]:
                want.add((aid, name, a[af], x[xf]))
        lead = x["investigators"][0]["EmailAddress"] if x["investigators"] else None
        if a["piEmail"] != lead:
            want.add((aid, "piEmail", a["piEmail"], lead))
    got = {tuple(r) for r in reconcile.api_xml_field_differences(spark, folder).collect()}
    assert got == want
    summary = {(r["kind"], r["field"]): r["records"] for r in reconcile.api_xml_diff_summary(spark, folder).collect()}
    assert summary[("new", None)] == len(set(api) - set(xml))
    assert summary[("differing", None)] == len({w[0] for w in want})
    per = Counter(w[1] for w in want)
    for name, _, _ in FIELDS + [("piEmail", "", "")]:
        assert summary[("differing", name)] == per[name]


def test_yearly_counts(spark, folder):
    api = api_rows(folder)
    ya = Counter(d.year for d in (brute.us_date(r["date"]) for r in api.values()) if d is not None)
    yx = Counter(a["Year"] for a in brute.current(folder))
    got = {r["year"]: (r["api_awards"], r["xml_awards"]) for r in reconcile.yearly_awards_api_vs_xml(spark, folder).collect()}
    assert got == {y: (ya[y], yx[y]) for y in set(ya) | set(yx)}


def test_common_ids_and_coverage(spark, folder):
    api_ids = Counter(r["id"] for r in brute.table(folder, "api_awards"))
    docs = Counter(d["AwardID"] for d in brute.landed_documents(folder))
    got = {r["AwardID"]: (r["api_rows"], r["xml_docs"]) for r in reconcile.common_award_ids(spark, folder).collect()}
    assert got == {k: (api_ids[k], docs[k]) for k in set(api_ids) & set(docs)}
    master = {a["AwardID"] for a in brute.current(folder)}
    cov = {r["sheet"]: r for r in programmes.coded_sheet_coverage(spark, folder).collect()}
    for sheet in ("icorps_coded", "smallbiz_coded"):
        ids = {r["AwardID"] for r in brute.table(folder, sheet)}
        assert (cov[sheet]["sheet_ids"], cov[sheet]["found"], cov[sheet]["master_ids"]) == (len(ids), len(ids & master), len(master))


def _categories(folder):
    cats = defaultdict(list)
    for r in brute.table(folder, "program_categories"):
        if r["Category"] is not None:
            cats[r["ProgramElement1_Text"].strip().lower()].append(r["Category"].lower())
    return {k: min(v) for k, v in cats.items()}


def _portfolios(folder):
    cats = _categories(folder)
    per = defaultdict(lambda: [set(), set()])
    for a in brute.current(folder):
        t = a["ProgramElement1_Text"]
        cat = cats.get(t.strip().lower(), "research") if t is not None else "research"
        cat = "research" if cat == "other" else cat
        for i in a["investigators"]:
            if not brute.blank(i["NSF_ID"]):
                per[i["NSF_ID"]][0].add(cat)
                per[i["NSF_ID"]][1].add(a["AwardID"])
    return per


def test_portfolio_keywords_pairs(spark, folder):
    per = _portfolios(folder)
    got = {r["NSF_ID"]: (r["portfolio"], r["awards"]) for r in programmes.investigator_portfolio(spark, folder).collect()}
    assert got == {k: (", ".join(sorted(c)), len(a)) for k, (c, a) in per.items()}
    texts = [", ".join(sorted(c)) for c, _ in per.values()]
    kw = {r["keyword"]: r["people"] for r in programmes.programme_keyword_counts(spark, folder).collect()}
    counts = {k: sum(k in t for t in texts) for k in ("sbir", "sttr", "i-corps")}
    assert kw == {**counts, "research": len(texts) - sum(counts.values())}
    pairs = {(r["from_type"], r["to_type"]): r["people"] for r in programmes.programme_pairs(spark, folder).collect()}
    types = ["sbir", "sttr", "i-corps", "research"]
    assert pairs == {(a, b): sum(a in c and b in c for c, _ in per.values()) for a in types for b in types if a != b}


def test_category_and_tiers(spark, folder):
    cats = _categories(folder)
    got = {r["AwardID"]: r["category"] for r in programmes.programme_category(spark, folder).collect()}
    for a in brute.current(folder):
        t = a["ProgramElement1_Text"]
        assert got[a["AwardID"]] == (cats.get(t.strip().lower(), "research") if t is not None else "research")
    tiers = {r["Institution_OrgUEINum"]: r["Research"] for r in brute.table(folder, "research_tiers")}
    counts = Counter(k for k in (brute.inst_key(a) for a in brute.current(folder)) if k is not None)
    got = {r["institution_key"]: (r["Research"], r["awards"]) for r in institutions.research_tier_attach(spark, folder).collect()}
    assert got == {k: (tiers.get(k), n) for k, n in counts.items()}


def test_zip_validity_and_hubs(spark, folder):
    codes = {z.zfill(5) for z in (r["ZipCode"] for r in brute.table(folder, "postal_codes"))}
    got = {r["AwardID"]: r for r in institutions.zip_validity(spark, folder).collect()}
    for a in brute.current(folder):
        z = a["Institution_Zip"]
        zip5 = None if z is None else z.strip()[:5]
        assert got[a["AwardID"]]["zip5"] == zip5
        assert got[a["AwardID"]]["valid"] == (zip5 is not None and zip5.zfill(5) in codes)

    def norm(s):
        return s.strip().lower().replace("–", "-").replace("‘", "'").replace("’", "'")

    roster = defaultdict(list)
    for r in brute.table(folder, "hub_roster"):
        roster[norm(r["alias"] if r["alias"] is not None else r["name"])].append(r["hub"])
    hubs = {r["AwardID"]: r["hub"] for r in institutions.hub_assignment(spark, folder).collect()}
    for a in brute.current(folder):
        n = a["Institution_Name"]
        want = None if brute.blank(n) else min(roster.get(norm(n), ["NOHUB"]))
        assert hubs[a["AwardID"]] == want


def test_catalogue_zip_check(spark, folder):
    cat = defaultdict(list)
    for r in brute.table(folder, "scorecard"):
        if r["ZIP"] is not None:
            cat[(r["ZIP"].split("-")[0].zfill(5), r["STABBR"])].append((r["UNITID"], r["INSTNM"]))
    combos = set()
    for a in brute.current(folder):
        k = brute.inst_key(a)
        if k is None:
            continue
        z = a["Institution_Zip"]
        zip5 = None if z is None else z.strip()[:5].zfill(5)
        st = None if a["Institution_State"] is None else a["Institution_State"].strip().upper()
        combos.add((k, zip5, st))
    want = set()
    matched_keys = set()
    for k, z, st in combos:
        for uid, name in cat.get((z, st), []):
            want.add((k, z, st, uid, name))
            matched_keys.add(k)
    want |= {(k, z, st, None, None) for k, z, st in combos if k not in matched_keys}
    got = [tuple(r) for r in institutions.catalogue_zip_check(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


NULL_FIELDS = FIELDS + [("abstractText", "abstractText", None)]


def test_null_comparisons(spark, folder):
    api = api_rows(folder)
    xml_all = {a["AwardID"]: a for a in brute.current(folder)}
    missing = {r["id"] for r in reconcile.api_awards_missing_from_xml(spark, folder).collect()}
    assert missing == set(api) - set(xml_all)
    got = {r["field"]: tuple(r)[1:] for r in reconcile.api_xml_null_comparison(spark, folder).collect()}
    xml = [a for a in xml_all.values() if a["Year"] >= 1980]
    for name, af, xf in FIELDS:
        assert got[name] == (sum(r[af] is None for r in api.values()), sum(a[xf] is None for a in xml), len(api), len(xml))
    shared = set(api) & set(xml_all)
    by = {(r["side"], r["year"], r["field"]): (r["nulls"], r["rows"]) for r in reconcile.api_xml_nulls_by_year(spark, folder).collect()}
    want = defaultdict(lambda: [0, 0])
    rows = Counter()
    for aid in shared:
        a, x = api[aid], xml_all[aid]
        ya = brute.us_date(a["date"]).year if brute.us_date(a["date"]) else None
        rows[("api", ya)] += 1
        rows[("xml", x["Year"])] += 1
        for name, af, xf in FIELDS:
            want[("api", ya, name)][0] += a[af] is None
            want[("xml", x["Year"], name)][0] += x[xf] is None
    for (side, year, name), (nulls, _) in want.items():
        assert by[(side, year, name)] == (nulls, rows[(side, year)])
    comp = {r["year"]: (r["api_nulls"], r["xml_nulls"], r["xml_better"]) for r in reconcile.api_xml_completeness_by_year(spark, folder).collect()}
    totals = defaultdict(lambda: [0, 0])
    for (side, year, field), (nulls, _) in by.items():
        totals[year][0 if side == "api" else 1] += nulls
    assert comp == {y: (a, x, x < a) for y, (a, x) in totals.items()}
