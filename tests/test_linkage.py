"""Institution links against a scan of the whole catalogue."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from grantlake.operators.similarity import match_key
from grantlake.plans import linkage


def _grams(key):
    padded = f" {key} "
    return {padded[i : i + 3] for i in range(max(len(padded) - 2, 1))}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def catalogue(spark, folder):
    rows = spark.createDataFrame([(r["UNITID"], r["INSTNM"]) for r in brute.table(folder, "scorecard")], "id long, name string")
    return {r["id"]: _grams(r["key"]) for r in rows.select("id", match_key(F.col("name")).alias("key")).collect() if r["key"]}


def _alike(a, b):
    return len(a & b) / len(a | b)


def test_every_institution_gets_its_best_entry(spark, folder, catalogue):
    rows = linkage.link_institutions_fuzzy(spark, folder).withColumn("key", match_key(F.col("Institution_Name"))).collect()
    assert {r.institution_key for r in rows} == set(brute.institution_summary(folder))
    for r in rows:
        if not r.key:
            assert r.UNITID is None
            continue
        best = min(((-_alike(_grams(r.key), g), i) for i, g in catalogue.items()))
        assert (r.UNITID, r.similarity) == (best[1], pytest.approx(-best[0]))


def length_model():
    """Made up for the test: a name's vector tells its length only."""

    class Lengths:
        def encode(self, names):
            return np.array([[np.cos(len(n) / 100), np.sin(len(n) / 100)] for n in names])

    return Lengths


def test_links_by_a_given_model(spark, folder):
    length = {r["UNITID"]: len(r["INSTNM"]) for r in brute.table(folder, "scorecard")}
    rows = linkage.link_institutions_embedding(spark, folder, length_model(), 2).collect()
    assert len(rows) == len(brute.institution_summary(folder))
    for r in rows:
        nearest = min(abs(n - len(r.Institution_Name)) for n in length.values())
        assert abs(length[r.UNITID] - len(r.Institution_Name)) == nearest
    names = linkage.name_embeddings(spark, folder, length_model(), 2).collect()
    assert {(r.kind, r.name) for r in names} == {("catalogue", r["INSTNM"]) for r in brute.table(folder, "scorecard")} | {
        ("institution", a["Institution_Name"]) for a in brute.current(folder) if a["Institution_Name"] is not None
    }


def test_patents_per_institution(spark):
    institutions = spark.createDataFrame([("U1", "University of Korvan"), ("U2", "Belmar Institute of Technology")], "id string, name string")
    rows = [("p1", "Univ. of Korvan"), ("p1", "UNIVERSITY OF KORVAN"), ("p2", "The University of Korvan"), ("p3", "Belmar Inst of Tech"), ("p4", "Quandle Motors"), ("p5", None)]
    patents = spark.createDataFrame(rows, "patent_id string, ee_name string")
    got = {tuple(r) for r in linkage.assignee_matches(patents, institutions).collect()}
    assert got == {("U1", "University of Korvan", 2, 3, 100.0), ("U2", "Belmar Institute of Technology", 1, 1, 100.0)}


def test_a_wrong_letter_in_a_short_name_keeps_the_link(spark):
    institutions = spark.createDataFrame([("U1", "Jongar College"), ("U2", "Jonvel Cottage")], "id string, name string")
    patents = spark.createDataFrame([("p1", "JONGAR COLLAGE"), ("p2", "JONGARD MOTORS")], "patent_id string, ee_name string")
    assert [r["institution_key"] for r in linkage.assignee_matches(patents, institutions).collect()] == ["U1"]
