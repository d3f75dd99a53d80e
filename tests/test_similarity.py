"""The prefix-filtered similarity join finds exactly the pairs an
all-pairs comparison finds."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantlake.operators.similarity import best_match, match_key, similar_names


def _key(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return [r[0] for r in df.select(match_key(F.col("name"))).collect()]


def _grams(key):
    padded = f" {key} "
    return {padded[i:i + 3] for i in range(max(len(padded) - 2, 1))}


def _all_pairs(spark, left, right, threshold):
    lk = dict(zip(left, _key(spark, [n for _, n in left])))
    rk = dict(zip(right, _key(spark, [n for _, n in right])))
    out = set()
    for l, a in lk.items():
        for r, b in rk.items():
            if not a or not b:
                continue
            ga, gb = _grams(a), _grams(b)
            if len(ga & gb) / len(ga | gb) >= threshold:
                out.add((l[0], r[0]))
    return out


WORDS = ["university", "univ", "of", "state", "tech", "institute", "college", "north", "the", "main campus", "-", "&"]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(WORDS), min_size=1, max_size=4), min_size=1, max_size=8),
    st.lists(st.lists(st.sampled_from(WORDS), min_size=1, max_size=4), min_size=1, max_size=8),
    st.sampled_from([0.3, 0.5, 0.8]),
)
def test_join_equals_all_pairs(spark, lwords, rwords, threshold):
    left = [(i, " ".join(w)) for i, w in enumerate(lwords)]
    right = [(100 + i, " ".join(w)) for i, w in enumerate(rwords)]
    ldf = spark.createDataFrame(left, "id int, name string")
    rdf = spark.createDataFrame(right, "id int, name string")
    got = {(r.lid, r.rid) for r in similar_names(ldf, rdf, threshold).collect()}
    assert got == _all_pairs(spark, left, right, threshold)


def test_best_match_ties_go_to_smallest_id(spark):
    ldf = spark.createDataFrame([(1, "State University")], "id int, name string")
    rdf = spark.createDataFrame([(7, "State University"), (3, "state university"), (9, "Other")], "id int, name string")
    best = best_match(similar_names(ldf, rdf, 0.5)).collect()
    assert [(r.lid, r.rid, r.score) for r in best] == [(1, 3, 100.0)]
    assert re.fullmatch(r"state university", _key(spark, ["The State Univ."])[0])
