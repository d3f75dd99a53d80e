"""Archive expansion, CSV round trips and frame helpers on inputs the
tests build from the landed tables."""

import io
import os
import tempfile
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from grantlake.operators import frames
from grantlake.sources import award_store, files
from grantlake.sources.landing import current_awards, landed_documents
from grantlake.sources.tables import read_table


def _write_archives(folder: str) -> tuple[str, list[dict]]:
    rows = pq.read_table(f"{folder}/award_docs.parquet").to_pylist()
    base = tempfile.mkdtemp(prefix="run-")
    by_archive: dict[str, dict] = {}
    for r in rows:
        by_archive.setdefault(r["archive"], {})[r["member_path"]] = r["xml"]
    for name, members in by_archive.items():
        os.makedirs(os.path.join(base, "nested"), exist_ok=True)
        with zipfile.ZipFile(os.path.join(base, "nested", name), "w") as zf:
            for path, xml in members.items():
                zf.writestr(path, xml)
    # A broken archive must be reported, not fail the run (made up for the test).
    with open(os.path.join(base, "2030.zip"), "wb") as fh:
        fh.write(b"not a zip")
    return base, rows


def test_csv_round_trip_keeps_line_breaks(spark):
    # Free-text cells with quotes, commas and line breaks, made up for the test.
    df = spark.createDataFrame(
        [("1", 'a "quoted", text\nover two lines', " padded "), ("2", None, "")], "id string, text string, pad string"
    )
    out = files.write_csv(df, tempfile.mkdtemp(prefix="run-"), stamp="t1")
    back = files.read_csv(spark, out, "id string, text string, pad string")
    assert sorted(back.collect()) == sorted(
        [("1", 'a "quoted", text\nover two lines', " padded "), ("2", None, None)]
    )


def test_write_tables_caps_rows(spark):
    df = spark.range(25).withColumn("x", F.col("id") * 2)
    paths = files.write_tables({"sheet": df.coalesce(1)}, tempfile.mkdtemp(prefix="run-"), max_rows_per_file=10)
    assert len([f for f in os.listdir(paths["sheet"]) if f.endswith(".parquet")]) == 3
    assert spark.read.parquet(paths["sheet"]).count() == 25


def test_frames(spark):
    a = spark.createDataFrame([("1", "x", "2.5"), ("2", None, "3")], "k string, v string, n string")
    b = spark.createDataFrame([("2", 1), ("3", 2)], "k string, w int")
    assert frames.project(a, ["v", "k"], {"v": "value"}, ["k"], "_a").columns == ["k_a", "value_a"]
    assert frames.shared_columns(a, b) == ["k"]
    inferred = frames.infer_numeric(a)
    assert dict(inferred.dtypes) == {"k": "double", "v": "string", "n": "double"}
    assert frames.stack([a, b]).count() == 4 and "w" in frames.stack([a, b]).columns
    assert frames.stack_distinct([a, a]).count() == 2
    keys, ca, cb = frames.common_keys(a, b, "k")
    assert [r.k for r in keys.collect()] == ["2"] and ca.count() == 1 and cb.count() == 1
    s = frames.sort_by_columns(a, ["v"], [False]).collect()
    assert [r.v for r in s] == ["x", None]
    assert [r.k for r in frames.first_n(a, 1, [F.col("k").desc()]).collect()] == ["2"]
    assert frames.fill_constant(a, {"v": ""}).where("v = ''").count() == 1


def test_store_gives_the_same_awards_without_parsing_or_shuffle(spark, data_root, tmp_path):
    docs = read_table(spark, f"{data_root}/odd", "award_docs")
    award_store.open_store(spark, "stored_test", str(tmp_path / "store"))
    early = docs.where("substring(archive, 1, 4) < '2012'")
    for landing in (early, docs, docs):  # the last one holds nothing new
        award_store.load_landings(landing, "stored_test")
    got = award_store.stored_awards(spark, "stored_test")
    want = current_awards(docs, award_store.STORED_FIELDS)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert spark.table("stored_test").count() == landed_documents(docs, []).select("source_path", "archive", "landed_at").distinct().count()
    report = got.select("AwardID", "AwardAmount", "Institution_Name")
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "from_xml" not in plan and "AbstractNarration" not in plan
    spark.sql("DROP TABLE stored_test")
