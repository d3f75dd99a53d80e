"""Award jobs against the plain-Python versions in ``brute``, on the small
landed tables and on the copy with nulls, repeats and repeated keys."""

from collections import Counter, defaultdict

import pytest

import brute
from grantlake.plans import awards, institutions, people, programmes, reports
from grantlake.sources.landing import read_awards

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_current_awards_fields(spark, folder):
    got = {r["AwardID"]: r for r in rows(read_awards(spark, folder))}
    want = {a["AwardID"]: a for a in brute.current(folder)}
    assert set(got) == set(want)
    for aid, a in want.items():
        for f in brute.FIELDS:
            assert got[aid][f] == a[f], (aid, f)
        assert got[aid]["source_path"] == a["member_path"]
        assert [{k: i[k] for k in brute.INV} for i in got[aid]["Investigators"]] == a["investigators"]


def test_institution_summary(spark, folder):
    df = institutions.institution_summary(spark, folder)
    assert df.columns == ["Institution_OrgUEINum_C", "Sum", "Count", "Institution_Name_C"]
    got = rows(df)
    want = brute.institution_summary(folder)
    assert {r["Institution_OrgUEINum_C"]: (r["Sum"], r["Count"], r["Institution_Name_C"]) for r in got} == want
    sums = [r["Sum"] for r in got]
    assert sums == sorted(sums, reverse=True)


def test_title_flags(spark, folder):
    got = {r["AwardID"]: r for r in rows(awards.title_programme_flags(spark, folder))}
    import re

    def flags(t):
        if t is None:
            return (0,) * 6
        out = []
        for prog in ("SBIR", "STTR"):
            out.append(int(bool(re.search(rf"(?<![^\W_]){prog}(?![^\W_])", t, re.I))))
            out.append(int(bool(re.search(rf"{prog}\s+Phase\s+I(?![^\W\d_])", t, re.I))))
            out.append(int(bool(re.search(rf"{prog}\s+Phase\s+II(?![^\W\d_])", t, re.I))))
        return tuple(out)

    for a in brute.current(folder):
        r = got[a["AwardID"]]
        assert (r["sbir"], r["sbir_1"], r["sbir_2"], r["sttr"], r["sttr_1"], r["sttr_2"]) == flags(a["AwardTitle"])


def test_title_flag_examples(spark):
    df = spark.createDataFrame(
        [("SBIR Phase I: X",), ("sbir phase II:X",), ("SBIRS work",), (None,), ("STTR  Phase\tI",), ("SBIR Phase III",)],
        "AwardTitle string",
    )
    from pyspark.sql import functions as F

    got = [tuple(r) for r in df.select(*awards.title_flags(F.col("AwardTitle"))).collect()]
    assert got[0][:3] == (1, 1, 0)
    assert got[1][:3] == (1, 0, 1)
    assert got[2] == (0,) * 6
    assert got[3] == (0,) * 6
    assert got[4][3:] == (1, 1, 0)
    assert got[5][:3] == (1, 0, 0)


def test_person_award_counts(spark, folder):
    cur = brute.current(folder)
    awards_of, leads = defaultdict(set), defaultdict(set)
    for a in cur:
        for pos, i in enumerate(a["investigators"]):
            if not brute.blank(i["NSF_ID"]):
                awards_of[i["NSF_ID"]].add(a["AwardID"])
                if pos == 0:
                    leads[i["NSF_ID"]].add(a["AwardID"])
    got = {r["NSF_ID"]: (r["awards"], r["lead_awards"]) for r in rows(people.person_award_counts(spark, folder))}
    assert got == {k: (len(v), len(leads[k])) for k, v in awards_of.items()}


def test_collaboration_components(spark, folder):
    cur = brute.current(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    award_people = {}
    for a in cur:
        ids = [i["NSF_ID"] for i in a["investigators"] if not brute.blank(i["NSF_ID"])]
        award_people[a["AwardID"]] = ids
        for p in ids:
            parent.setdefault(p, p)
        for p in ids[1:]:
            ra, rb = find(ids[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(set)
    for p in parent:
        comp[find(p)].add(p)
    label = {p: min(members) for members in comp.values() for p in members}
    n_awards = Counter()
    for aid, ids in award_people.items():
        for lab in {label[p] for p in ids}:
            n_awards[lab] += 1
    got = {r["NSF_ID"]: r for r in rows(people.collaboration_components(spark, folder))}
    assert set(got) == set(parent)
    for p, r in got.items():
        assert r["component"] == label[p]
        assert r["component_size"] == len(comp[find(p)])
        assert r["component_awards"] == n_awards[label[p]]


def test_top_institutions_by_year(spark, folder):
    totals = defaultdict(lambda: [brute.Decimal("0"), 0, False])
    for a in brute.current(folder):
        k = brute.inst_key(a)
        if k is None:
            continue
        t = totals[(a["Year"], k)]
        m = brute.money(a["AwardAmount"])
        t[1] += 1
        if m is not None:
            t[0] += m
            t[2] = True
    per_year = defaultdict(list)
    for (y, k), (s, n, has) in totals.items():
        per_year[y].append((s if has else None, k, n))
    got = rows(institutions.top_institutions_by_year(spark, folder, 3))
    for y, items in per_year.items():
        items.sort(key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))
        want = [(i + 1, k) for i, (_, k, _) in enumerate(items[:3])]
        assert sorted((r["rank"], r["institution_key"]) for r in got if r["Year"] == y) == want


def test_uei_name_conflicts(spark, folder):
    pairs = Counter()
    for a in brute.current(folder):
        if brute.blank(a["Institution_OrgUEINum"]) or a["Institution_Name"] is None:
            continue
        pairs[(a["Institution_OrgUEINum"].strip(), a["Institution_Name"])] += 1
    names = Counter(u for u, _ in pairs)
    want = {(u, n): (c, names[u]) for (u, n), c in pairs.items() if names[u] >= 2}
    got = {(r["uei"], r["name"]): (r["awards"], r["names"]) for r in rows(institutions.uei_name_conflicts(spark, folder))}
    assert got == want


def test_address_imputation_never_changes_values(spark, folder):
    got = {r["AwardID"]: r for r in rows(institutions.address_imputation(spark, folder))}
    cur = brute.current(folder)
    assert len(got) == len(cur)
    for a in cur:
        r = got[a["AwardID"]]
        for raw, c in (("Institution_City", "Institution_City_C"), ("Institution_Zip", "Institution_Zip_C")):
            if a[raw] is not None:
                assert r[c] == a[raw]


def test_address_imputation_first_pass(spark, folder):
    cur = brute.current(folder)
    by_uei = defaultdict(list)
    for a in cur:
        if not brute.blank(a["Institution_OrgUEINum"]):
            by_uei[a["Institution_OrgUEINum"].strip()].append(a["Institution_City"])
    got = {r["AwardID"]: r for r in rows(institutions.address_imputation(spark, folder))}
    for a in cur:
        if a["Institution_City"] is None and not brute.blank(a["Institution_OrgUEINum"]):
            m = brute.mode(by_uei[a["Institution_OrgUEINum"].strip()])
            if m is not None:
                assert got[a["AwardID"]]["Institution_City_C"] == m


def test_regional_report_counts(spark, folder):
    cities, schools = ["Lorsel"], [r"^University of"]
    import re

    kept = [
        a for a in brute.current(folder)
        if (a["Institution_City"] is not None and a["Institution_City"].upper() in {c.upper() for c in cities})
        or (a["Institution_Name"] is not None and any(re.search(s, a["Institution_Name"], re.I) for s in schools))
    ]
    got = rows(reports.regional_report(spark, folder, cities, schools))
    assert len(got) == 3 * len(kept)
    leads = Counter()
    for a in kept:
        if a["investigators"] and a["investigators"][0]["FirstName"] is not None and a["investigators"][0]["LastName"] is not None:
            leads[(a["investigators"][0]["FirstName"], a["investigators"][0]["LastName"])] += 1
    for r in got:
        if r["Investigator_Number"] == 1 and r["lead_grants"] is not None:
            assert r["lead_grants"] == leads[(r["Investigator_FirstName"], r["Investigator_LastName"])]


def test_contact_table(spark, folder):
    allowed = brute.table(folder, "allowed_institutions")
    names = {r["Institution_Name"] for r in allowed}
    domains = {r["email_domain"].lower() for r in allowed}
    newest = {}
    for a in brute.current(folder):
        for i in a["investigators"]:
            e = i["EmailAddress"]
            if e is None:
                continue
            d = brute.us_date(a["AwardEffectiveDate"])
            key = (a["Year"], d is not None, d or brute.dt.date.min, a["AwardEffectiveDate"] or "", a["AwardID"])
            if e not in newest or key > newest[e][0]:
                newest[e] = (key, a, i)
    import re

    want = set()
    for e, (_, a, i) in newest.items():
        ext = ".".join(e.split("@")[-1].strip().lower().split(".")[-2:])
        if a["Year"] > 2015 and a["Institution_Name"] in names and re.match(r"[^@]+@[^@]+\.[^@]+", e) and ext in domains:
            want.add((e, a["AwardID"]))
    got = {(r["Email"], r["AwardID"]) for r in rows(people.contact_table(spark, folder))}
    assert got == want


def test_merge_coded_flags(spark, folder):
    import re

    def clean(v):
        if v is not None and re.fullmatch(r"[0-9]+", v):
            return int(v)
        return 1 if v == "1.0" else 0

    best = defaultdict(dict)
    for sheet, flags in programmes.SHEETS.items():
        for r in brute.table(folder, sheet):
            for f in flags:
                best[r["AwardID"]][f] = max(best[r["AwardID"]].get(f, 0), clean(r[f]))
    got = {r["AwardID"]: r for r in rows(programmes.merge_coded_flags(spark, folder))}
    cur = brute.current(folder)
    assert set(got) == {a["AwardID"] for a in cur}
    for aid, r in got.items():
        for f in programmes.ICORPS_FLAGS + programmes.SMALLBIZ_FLAGS:
            assert r[f] == best.get(aid, {}).get(f, 0), (aid, f)


def test_awards_in_a_city(spark, folder):
    city = Counter(a["Institution_City"].lower() for a in brute.current(folder) if a["Institution_City"]).most_common(1)[0][0]
    want = {a["AwardID"] for a in brute.current(folder) if (a["Institution_City"] or "").lower() == city}
    got = rows(awards.awards_in_city(spark, folder, city.upper()))
    assert {r["AwardID"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("term", ["I-Corps", "sttr"])
def test_awards_of_a_programme(spark, folder, term):
    texts = lambda a: [a["AwardTitle"], *a["element_texts"]]
    want = {a["AwardID"] for a in brute.current(folder) if any(term.lower() in (t or "").lower() for t in texts(a))}
    got = rows(awards.programme_subset(spark, folder, term))
    assert {r["AwardID"] for r in got} == want and len(got) == len(want)


def test_share_of_valid_zips(spark, folder):
    codes = {r["ZipCode"].zfill(5) for r in brute.table(folder, "postal_codes")}
    zips = [a["Institution_Zip"] for a in brute.current(folder)]
    valid = sum(z is not None and z.strip()[:5].zfill(5) in codes for z in zips)
    (got,) = rows(institutions.valid_zip_share(spark, folder))
    assert (got["awards"], got["valid_count"]) == (len(zips), valid)
    assert got["valid_share"] == pytest.approx(valid / len(zips))
