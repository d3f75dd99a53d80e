"""Streaming ingest and running totals end equal to the batch jobs, also
when the stream is fed in several runs and restarted."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grantlake.plans import institutions
from grantlake.sources.tables import SCHEMAS
from grantlake.streaming import award_stream


def test_stream_totals_in_several_runs_equal_summary(spark, data_root):
    folder = f"{data_root}/odd"
    land = tempfile.mkdtemp(prefix="run-")
    docs = spark.read.parquet(f"{folder}/award_docs.parquet")
    years = sorted(r[0] for r in docs.select("archive").distinct().collect())
    out = tempfile.mkdtemp(prefix="run-")
    # Archives land one after another; each run picks up what is new.
    for i, chunk in enumerate([years[: len(years) // 2], years[len(years) // 2 :]]):
        docs.where(F.col("archive").isin(chunk)).write.parquet(os.path.join(land, f"batch{i}"))
        award_stream.run_institution_totals(spark, land + "/*", out)
    assert_equal_to_summary(spark, out, folder)


def test_stream_totals_do_not_depend_on_order(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/award_docs.parquet")
    land, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    # Good, amended and broken versions of the same awards land in mixed-up runs.
    for i in (2, 0, 1):
        docs.where(F.pmod(F.xxhash64("xml", "landed_at"), F.lit(3)) == i).write.parquet(os.path.join(land, f"batch{i}"))
        award_stream.run_institution_totals(spark, land + "/*", out)
    assert_equal_to_summary(spark, out, folder)


def land_members(spark, folder, layout):
    """Write three members as the landed table in one of its layouts: a single file, or a folder of files."""
    award = (
        "<rootTag><Award><AwardID>{0}</AwardID><AwardAmount>{1}</AwardAmount>"
        "<Institution><Name>Made-up College</Name></Institution></Award></rootTag>"
    )
    day = datetime.datetime(2020, 1, 1)
    # Invented members: two awards, and one that is cut off.
    rows = [("2019/1.xml", award.format(1, 10), day), ("2019/2.xml", award.format(2, 5), day), ("2019/3.xml", "<root", day)]
    table = f"{folder}/award_docs.parquet"
    docs = spark.createDataFrame([(p, "2019.zip", x, t) for p, x, t in rows], SCHEMAS["award_docs"])
    if layout == "folder":
        docs.repartition(3, "member_path").write.parquet(table)
    else:
        docs.toPandas().to_parquet(table, coerce_timestamps="us")


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_ingest_reads_each_table_layout(spark, tmp_path, layout):
    land_members(spark, tmp_path, layout)
    got = award_stream.award_stream_ingest(spark, str(tmp_path)).select("source_path", "Year", "AwardID", "AwardAmount")
    assert sorted(map(tuple, got.collect())) == [("2019/1.xml", 2019, "1", "10"), ("2019/2.xml", 2019, "2", "5")]


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_totals_read_each_table_layout(spark, tmp_path, layout):
    land_members(spark, tmp_path, layout)
    got = award_stream.stream_institution_totals(spark, str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("Made-up College", Decimal("15.00"), 2)]


def test_stream_totals_of_an_empty_table_are_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["award_docs"]).write.parquet(f"{tmp_path}/award_docs.parquet")
    assert award_stream.stream_institution_totals(spark, str(tmp_path)).count() == 0


def assert_equal_to_summary(spark, out, folder):
    got = {r["institution_key"]: (r["Sum"], r["Count"]) for r in award_stream.institution_totals(spark, out).collect()}
    want = {
        r["Institution_OrgUEINum_C"]: (r["Sum"], r["Count"])
        for r in institutions.institution_summary(spark, folder).collect()
    }
    assert got == want
