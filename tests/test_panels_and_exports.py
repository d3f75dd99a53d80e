"""Reports over time, completed addresses and the CSV export against plain Python."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

import brute
from grantlake.plans import awards, institutions, panels


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _people(award):
    return {i["NSF_ID"].strip() for i in award["investigators"] if not brute.blank(i["NSF_ID"])}


def _mentions(award, *words):
    return any(w.lower() in (award["AwardTitle"] or "").lower() for w in words)


def test_obligations_count_every_entry(spark, folder):
    money, ids = defaultdict(Decimal), defaultdict(set)
    for a in brute.current(folder):
        directorate = None if brute.blank(a["Directorate_Abbreviation"]) else a["Directorate_Abbreviation"].strip()
        for entry in a["obligations"]:
            found = re.fullmatch(r"(\d{4})~(\S+)", entry.strip())
            if found and brute.money(found[2]) is not None:
                key = int(found[1]), directorate
                money[key] += brute.money(found[2])
                ids[key].add(a["AwardID"])
    total = defaultdict(Decimal)
    for (year, _), amount in money.items():
        total[year] += amount
    rows = panels.obligations_by_fiscal_year(spark, folder).collect()
    assert {(r.fiscal_year, r.directorate): (r.obligated, r.awards) for r in rows} == {k: (money[k], len(ids[k])) for k in money}
    assert len(rows) == len(money)
    for r in rows:
        share = float(r.obligated) / float(total[r.fiscal_year]) if total[r.fiscal_year] else None
        assert r.share == pytest.approx(share)


def test_panel_has_every_year(spark, folder):
    current = brute.current(folder)
    latest = max(a["Year"] for a in current)
    groups = defaultdict(list)
    for a in current:
        if brute.inst_key(a) is not None:
            groups[brute.inst_key(a)].append(a)
    expected = {}
    for key, rows in groups.items():
        to_date = Decimal(0)
        entry = min((a["Year"] for a in rows if _mentions(a, "I-Corps")), default=None)
        for year in range(min(a["Year"] for a in rows), latest + 1):
            own = [a for a in rows if a["Year"] == year]
            total = sum((brute.money(a["AwardAmount"]) or Decimal(0) for a in own), Decimal(0))
            to_date += total
            expected[key, year] = (
                len(own), total, len(set().union(*map(_people, own))), sum(_mentions(a, "I-Corps") for a in own),
                sum(_mentions(a, "SBIR", "STTR") for a in own), to_date, None if entry is None else year - entry,
            )
    rows = panels.institution_year_panel(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected


def test_follow_on_awards(spark, folder):
    current = brute.current(folder)
    latest = max(a["Year"] for a in current)
    icorps, small = defaultdict(list), defaultdict(list)
    for a in current:
        for person in _people(a):
            if _mentions(a, "I-Corps"):
                icorps[person].append(a["Year"])
            if _mentions(a, "SBIR", "STTR"):
                small[person].append(a["Year"])
    cohorts = defaultdict(list)
    for person, years in icorps.items():
        cohorts[min(years)].append(small[person])
    expected = set()
    for c, people in cohorts.items():
        within = [sum(any(c < y <= c + n for y in years) for years in people) if c + n <= latest else None for n in (1, 3, 5)]
        prior, ever = (sum(any(rule(y) for y in years) for years in people) for rule in (lambda y: y <= c, lambda y: y > c))
        expected.add((c, len(people), prior, *within, ever))
    assert {tuple(r) for r in panels.icorps_follow_on(spark, folder).collect()} == expected


def test_address_gaps_by_step(spark, folder):
    current = brute.current(folder)
    expected = {}
    for field in institutions.ALL_ADDRESS_FIELDS:
        value = {a["AwardID"]: a[field] for a in current}
        counts = [sum(v is None for v in value.values())]
        uei = lambda a: None if brute.blank(a["Institution_OrgUEINum"]) else a["Institution_OrgUEINum"].strip()
        for key in (uei, lambda a: a["Institution_Name"]):
            seen = defaultdict(list)
            for a in current:
                seen[key(a)].append(value[a["AwardID"]])
            fill = {k: brute.mode(v) for k, v in seen.items() if k is not None}
            for a in current:
                if value[a["AwardID"]] is None:
                    value[a["AwardID"]] = fill.get(key(a))
            counts.append(sum(v is None for v in value.values()))
        expected[field] = (counts[0], counts[0] - counts[1], counts[1] - counts[2], counts[2])
    assert {r[0]: tuple(r[1:]) for r in institutions.address_fill_report(spark, folder).collect()} == expected


def test_csv_export_keeps_text(spark, folder):
    rows = awards.awards_csv_export(spark, folder).collect()
    expected = {a["AwardID"]: tuple(a[f] or None for f in ("Year", *awards.EXPORT_FIELDS)) for a in brute.current(folder)}
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_csv_export_of_difficult_text_twice(spark, tmp_path):
    texts = [' a "b", c\\', "\\", '"', '""', "a\nb\r\nc\rd", "#x", "007", "é “q”", ",", "\\n", "null", " ", "'", '\\"', "\t"]
    table = spark.createDataFrame([(str(i), 2000 + i % 2, t) for i, t in enumerate(texts)] + [("e", 2000, ""), ("n", 2001, None)], "AwardID string, Year int, AwardTitle string")
    for _ in range(2):
        back = awards.export_csv(table, str(tmp_path / "out")).collect()
        assert {r.AwardID: r.AwardTitle for r in back} == {**{str(i): t for i, t in enumerate(texts)}, "e": None, "n": None}
        assert len(back) == len(texts) + 2
