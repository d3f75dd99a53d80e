"""The combined reports hold what their parts hold, and smaller reports follow their rule."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from grantlake.plans import awards, institutions, people, programmes, reconcile
from grantlake.sources.landing import read_awards
from grantlake.sources.tables import API_FIELDS, read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_conformed_feed_loses_nothing(spark, folder):
    api = reconcile.stack_feeds(read_table(spark, folder, "api_awards"))
    out = reconcile.api_feed_conform(spark, folder)
    names = dict(reconcile.FEED_TO_ARCHIVE)
    assert {names.get(c, c) for c in [*API_FIELDS, "pulled_at"]} <= set(out.columns)
    assert len(set(out.columns)) == len(out.columns)
    once = [c for c in API_FIELDS if list(names.values()).count(names.get(c)) < 2]
    expected = Counter(tuple(r[c] or "" for c in once) for r in api.collect())
    assert Counter(tuple(r[names.get(c, c)] for c in once) for r in out.collect()) == expected


def test_reconciliation_report(spark, folder):
    rows = reconcile.reconcile_api_xml(spark, folder).collect()
    found = Counter(r.kind for r in rows)
    new = {r.id for r in reconcile.api_awards_missing_from_xml(spark, folder).collect()}
    assert {r.AwardID for r in rows if r.kind == "new"} == new and found["new"] == len(new)
    differing = {tuple(r) for r in reconcile.api_xml_field_differences(spark, folder).collect()}
    assert {tuple(r[1:]) for r in rows if r.kind == "differing"} == differing and found["differing"] == len(differing)
    xml = {a["AwardID"]: a for a in brute.current(folder)}
    feed = {}
    for r in brute.table(folder, "api_awards"):
        if r["id"] in xml and (r["id"] not in feed or (r["pulled_at"], r["feed"]) > (feed[r["id"]]["pulled_at"], feed[r["id"]]["feed"])):
            feed[r["id"]] = r
    shares = {r.field: (float(r.api_value), float(r.xml_value)) for r in rows if r.kind == "completeness"}
    have = lambda values: round(sum(v is not None for v in values) / len(feed), 4)
    for name, column, archive in reconcile.NULL_FIELDS:
        assert shares[name] == (have([r[column] for r in feed.values()]), have([xml[i][archive] for i in feed]))


def test_programme_analysis_counts(spark, folder):
    table = programmes.consistent_people(
        read_awards(spark, folder, programmes.PORTFOLIO_FIELDS), read_table(spark, folder, "program_categories")
    ).collect()
    conflicts = {r.NSF_ID for r in people.person_name_conflicts(spark, folder).collect()}
    assert {r.NSF_ID for r in table} == {r.NSF_ID for r in programmes.investigator_portfolio(spark, folder).collect()} - conflicts
    expected = {}
    for a in programmes.PROGRAMME_TYPES:
        expected["keyword", a, None, None] = sum(a in r.portfolio for r in table)
        for b in programmes.PROGRAMME_TYPES:
            both = [r for r in table if a in r.categories and b in r.categories]
            if a != b:
                expected["pair", a, b, None] = len(both)
                for span in programmes.DURATION_BUCKETS:
                    expected["pair by duration", a, b, span] = sum(r.bucket == span for r in both)
    assert {tuple(r[:4]): r.people for r in programmes.programme_analysis(spark, folder).collect()} == expected


def test_pairs_by_duration_count_people(spark, folder):
    table = programmes.with_span(programmes._portfolios(spark, folder)).collect()
    for r in programmes.programme_pairs_by_duration(spark, folder).collect():
        assert r.people == sum(r.from_type in p.categories and r.to_type in p.categories and p.bucket == r.bucket for p in table)


def test_flag_totals_sum_all_awards(spark, folder):
    merged = programmes.merge_coded_flags(spark, folder).collect()
    totals = {r.Feature: r.Total for r in programmes.coded_flag_totals(spark, folder).collect()}
    assert totals == {f: sum(r[f] for r in merged) for f in programmes.ICORPS_FLAGS + programmes.SMALLBIZ_FLAGS}
    ids = {a["AwardID"] for a in brute.current(folder)}
    assert {r.AwardID for r in merged} == ids and len(merged) == len(ids)
