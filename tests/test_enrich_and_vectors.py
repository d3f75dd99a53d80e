"""The enriched table keeps every award and value it should, and the
vector search finds the same nearest entries as a full numpy scan."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from grantlake.operators.similarity import SetIndex, VectorIndex, hashed_ngram_vectors, most_alike, nearest_sets
from grantlake.plans import enrich, institutions, programmes


def test_enriched_rows_and_values(spark, data_root):
    folder = f"{data_root}/odd"
    df = enrich.enrich_awards(spark, folder)
    assert df.columns == enrich.ENRICHED_COLUMNS
    rows = df.collect()
    cur = [a for a in brute.current(folder) if brute.inst_key(a) is not None]
    assert len(rows) == sum(max(len(a["investigators"]), 1) for a in cur)
    by_award = {a["AwardID"]: a for a in cur}
    flags = {r["AwardID"]: r for r in programmes.merge_coded_flags(spark, folder).collect()}
    for r in rows:
        a = by_award[r["AwardID"]]
        assert r["Institution_OrgUEINum_C"] == brute.inst_key(a)
        z = a["Institution_Zip"]
        if z is not None:
            assert r["Institution_Zip_C"] == z.strip()[:5]
        for f in programmes.ICORPS_FLAGS + programmes.SMALLBIZ_FLAGS:
            assert r[f] == flags[r["AwardID"]][f]


def test_nearest_vectors_match_numpy(spark):
    rng = np.random.default_rng(7)
    q = rng.normal(size=(40, 8))
    c = rng.normal(size=(25, 8))
    q[3] = 0.0  # a zero query vector has no defined cosine
    qn = [v / np.linalg.norm(v) if np.linalg.norm(v) else v for v in q]
    cn = [v / np.linalg.norm(v) for v in c]
    queries = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(qn)], "id int, value array<double>")
    catalogue = spark.createDataFrame([(100 + i, [float(x) for x in v]) for i, v in enumerate(cn)], "id int, value array<double>")
    got = {r["id"]: (r["match_id"], r["likeness"]) for r in most_alike(queries, catalogue, block_rows=7).collect()}
    sims = np.array(qn) @ np.array(cn).T
    for i in range(len(qn)):
        j = int(np.argmax(np.round(sims[i], 9)))
        assert got[i][0] == 100 + j
        assert abs(got[i][1] - sims[i, j]) < 1e-9


def test_most_alike_sets_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    sets = [sorted({int(x) for x in rng.integers(0, 30, size=rng.integers(1, 12))}) for _ in range(60)]
    frame = lambda rows: spark.createDataFrame(rows, "id int, value array<long>")
    queries, catalogue = list(enumerate(sets[:35])), [(100 + i, s) for i, s in enumerate(sets[35:])]
    got = {r["id"]: (r["match_id"], r["likeness"]) for r in most_alike(frame([*queries, (99, None)]), frame(catalogue), nearest_sets, 9).collect()}
    alike = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    assert got == {i: min(((c, alike(s, t)) for c, t in catalogue), key=lambda x: (-x[1], x[0])) for i, s in queries}
    assert most_alike(frame(queries), frame([]), nearest_sets).isEmpty()


def test_hashed_vectors_are_unit_or_null(spark):
    names = spark.createDataFrame([(1, "State University"), (2, ""), (3, None), (4, "Tech Inst.")], "id int, name string")
    got = {r["id"]: r["vector"] for r in hashed_ngram_vectors(names, dim=32).collect()}
    assert got[2] is None and got[3] is None
    for i in (1, 4):
        assert abs(np.linalg.norm(got[i]) - 1.0) < 1e-9
    same = spark.createDataFrame([(1, "state univ"), (2, "State University")], "id int, name string")
    v = {r["id"]: r["vector"] for r in hashed_ngram_vectors(same, dim=32).collect()}
    assert v[1] == v[2]


def test_institution_profile_agrees_with_summary(spark, data_root):
    folder = f"{data_root}/odd"
    prof = {r["institution_key"]: r for r in enrich.institution_profile(spark, folder).collect()}
    summ = {r["Institution_OrgUEINum_C"]: r for r in institutions.institution_summary(spark, folder).collect()}
    tiers = {r["institution_key"]: r["Research"] for r in institutions.research_tier_attach(spark, folder).collect()}
    assert set(prof) == set(summ)
    for k, p in prof.items():
        s = summ[k]
        assert (p["Sum"], p["Count"], p["name"], p["Research"]) == (s["Sum"], s["Count"], s["Institution_Name_C"], tiers[k])
        assert 0 <= p["small_business_awards"] <= p["awards"]


def test_set_index_finds_the_best_without_comparing_all():
    draw = np.random.default_rng(8)
    # A few members are in most sets, as common words are in most names.
    member = lambda: int(min(draw.integers(0, 30), draw.integers(0, 30))) if draw.random() < 0.5 else int(draw.integers(30, 3000))
    entries = [np.array(sorted({member() for _ in range(20)})) for _ in range(800)]
    queries = [np.array(sorted({*draw.choice(e, 14).tolist(), member(), 5000})) for e in entries[::8]] + [np.array([6000]), entries[7]]
    index = SetIndex(entries)
    for q in queries:
        alike = [len(np.intersect1d(q, e)) / len(np.union1d(q, e)) for e in entries]
        assert index.nearest(q) == (int(np.argmax(alike)), pytest.approx(max(alike)))
    assert index.compared < 0.3 * len(entries) * len(queries)


def test_vector_index_skips_lists_and_equals_a_full_scan():
    draw = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    clusters = unit(draw.normal(size=(30, 16)))
    around = lambda n: unit(clusters[draw.integers(0, 30, n)] + 0.1 * draw.normal(size=(n, 16)))
    entries = around(900)
    entries[40], entries[500], entries[700] = 0.0, entries[10], entries[10]
    queries = np.vstack([around(200), unit(draw.normal(size=(20, 16))), np.zeros((1, 16)), entries[[700, 40]], -entries[:3]])
    index = VectorIndex(entries)
    place, cosine = index.nearest(queries)
    found = np.round(queries @ entries.T, 9)
    assert (place == found.argmax(axis=1)).all() and np.allclose(cosine, found.max(axis=1))
    assert index.searched + index.skipped == len(queries) * len(index.lists)
    assert index.skipped > 0.7 * len(queries) * len(index.lists)
    assert [a.tolist() for a in VectorIndex(entries[:1]).nearest(entries[:1])] == [[0], [1.0]]


def test_a_heavy_institution_is_filled_by_many_tasks(spark):
    # A tenth of the awards is of one institution, and another tenth of none.
    rows = [(f"{i}", None if i % 10 == 1 else "hot" if i % 10 == 0 else f"u{i % 5003}", None if i % 3 else f"city {i % 10}") for i in range(40_000)]
    awards = spark.createDataFrame(rows, "AwardID string, uei string, city string").repartition(8, "AwardID")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        # Small tables would be broadcast and small partitions merged, which large ones aren't.
        for k, v in zip(kept, ("false", "-1", "40")):
            spark.conf.set(k, v)
        heavy = institutions.heavy_groups(awards, "uei")
        assert [r["uei"] for r in heavy.collect()] == ["hot"]
        filled = institutions.fill_from_group(awards, "uei", ["city"], heavy).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(filled) == len(rows) and all(r["city"] == "city 0" for r in filled if r["uei"] == "hot")
    assert {r["AwardID"]: r["city"] for r in filled if r["uei"] is None} == {i: c for i, u, c in rows if u is None}
    sizes = np.bincount([r["task"] for r in filled], minlength=40)
    assert sizes.max() < 2 * np.median(sizes)
