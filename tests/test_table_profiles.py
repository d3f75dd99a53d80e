"""Candidate keys and shared values on small tables, against plain Python."""

from itertools import product

from grantlake.plans.quality import candidate_key_report, shares_any_value


def test_rows_that_share_a_value_in_any_column(spark):
    rows = [("a", 1, None), ("b", 2, "x"), ("c", 1, "y"), ("d", 4, "z"), ("d", 4, "z"), (None, 5, "w"), ("e", 6, None), ("1", 7, "v"), ("v", 8, "8")]
    rows += [(f"n{i}", 100 + i, "hot") for i in range(50)]
    frame = spark.createDataFrame(rows, "column string, v0 long, c string")
    distinct = set(rows)
    want = {r for r in distinct if any(r != o and any(x == y for x, y in zip(r, o)) for o in distinct)}
    got = [tuple(r) for r in shares_any_value(frame).collect()]
    assert len(got) == len(want) and set(got) == want
    assert shares_any_value(frame.limit(0)).isEmpty()


def test_null_and_swapped_values_are_told_apart(spark):
    rows = list(product((None, "", "a"), repeat=2))
    frame = spark.createDataFrame([(a, b, f"{i}") for i, (a, b) in enumerate(rows)], "a string, b string, id string")
    report = {r["column"]: (r["distinct"], r["rows"], r["is_key"]) for r in candidate_key_report(frame).collect()}
    assert report == {"a": (3, 9, False), "b": (3, 9, False), "id": (9, 9, True)}
    assert {tuple(r)[1:] for r in candidate_key_report(frame.limit(0)).collect()} == {(0, 0, True)}


def test_long_texts_stay_in_their_tasks(spark, tmp_path):
    spark.createDataFrame([("a" * 5000, 1), (None, 1)], "text string, n int").write.parquet(str(tmp_path / "t"))
    report = candidate_key_report(spark.read.parquet(str(tmp_path / "t")))
    shuffled = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("text" in line for line in shuffled)
