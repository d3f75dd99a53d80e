"""Pulled feed files, feed changes and archive releases."""

import csv
import datetime as dt
import io
import zipfile

import pytest

import brute
from grantlake.plans import feeds
from grantlake.sources.tables import API_FIELDS, read_table


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_feed_files_against_plain_reader(spark, folder):
    best, seen = {}, {}
    for file in brute.table(folder, "feed_files"):
        reader = csv.reader(io.StringIO(file["content"].decode("utf-8-sig"), newline=""), strict=True)
        header = next(reader)
        place = 0
        while "id" in header:
            try:
                row = next(reader)
            except csv.Error:
                continue
            except StopIteration:
                break
            place += 1
            if len(row) != len(header):
                continue
            record = {k: v or None for k, v in zip(header, row)}
            key = (record["id"] or "").strip()
            if key:
                seen.setdefault(key, set()).add(file["path"])
                order = (file["pulled_at"], file["path"], place)
                if key not in best or order > best[key][0]:
                    best[key] = (order, record)
    rows = feeds.feed_file_ingest(spark, folder).collect()
    assert len(rows) == len(best)
    for r in rows:
        order, record = best[r.id]
        assert (r.path, r.files) == (order[1], len(seen[r.id]))
        assert [r[f] for f in feeds.FEED_FILE_FIELDS[1:]] == [record.get(f) for f in feeds.FEED_FILE_FIELDS[1:]]
        date = brute.us_date(record.get("date"))
        assert r.Year == (date.year if date else None)


def test_damaged_feed_records_cost_only_themselves(spark, tmp_path):
    # Made-up files: a byte-order mark, missing columns, a field too many, an open quote, no id column, a long text.
    long = "x" * 200_000
    files = {
        "a.csv": '﻿,id,title\n0, 1 ,"a ""b"", c\\"\n1,2,x,y\n2,,no id\n3,3,""\n4,4,"open\n'.encode(),
        "b.csv": f"title,id\n{long},1\n".encode(),
        "c.csv": b"<html>\n",
        "d.csv": b"id,title\n",
        "e.csv": b"",
    }
    rows = [(p, dt.datetime(2024, 1, 1 + i), c) for i, (p, c) in enumerate(files.items())]
    table = spark.createDataFrame(rows, "path string, pulled_at timestamp, content binary")
    for _ in range(2):
        paths = feeds.load_feed_files(spark, table, str(tmp_path / "feed"))
        read = {name: spark.read.parquet(path).collect() for name, path in paths.items()}
        assert {(r.id, r.title, r.path, r.files) for r in read["current"]} == {("1", long, "b.csv", 2), ("3", None, "a.csv", 1)}
        assert sorted((r.path, r.place) for r in read["set_aside"]) == [("a.csv", 2), ("a.csv", 5), ("c.csv", 0), ("e.csv", 0)]
        report = {r.path: (r.read, r.loaded, r.set_aside, r.accepted) for r in read["report"]}
        assert report == {"a.csv": (5, 2, 2, True), "b.csv": (1, 1, 0, True), "c.csv": (0, 0, 0, False), "d.csv": (0, 0, 0, True), "e.csv": (0, 0, 0, False)}


def test_change_log_against_plain_comparison(spark, folder):
    low = lambda v: (v is not None, v if v is not None else "")
    compared = [c for c in API_FIELDS if c not in ("id", "feed")]
    versions = {}
    for row in {tuple(r[c] for c in ("id", "pulled_at", "feed", *compared)) for r in brute.table(folder, "api_awards")}:
        versions.setdefault(row[0], []).append(row[1:])
    expected = set()
    for key, rows in versions.items():
        rows.sort(key=lambda r: [low(v) if not isinstance(v, dt.datetime) else v for v in r])
        for n, (a, b) in enumerate(zip(rows, rows[1:]), 2):
            expected |= {(key, n, c, x, y) for c, x, y in zip(compared, a[2:], b[2:]) if x != y}
    rows = feeds.feed_change_log(spark, folder).collect()
    assert {tuple(r[:5]) for r in rows} == expected and len(rows) == len(expected)


def _newest_readable(archives):
    best = {}
    for a in archives:
        file = a["path"].split("/")[-1]
        if not file.split(".")[0].isdigit():
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(a["content"])) as z:
                members = {i.filename: z.read(i) for i in z.infolist()}
        except Exception:
            continue
        if file not in best or (a["landed_at"], a["path"]) > best[file][0]:
            best[file] = ((a["landed_at"], a["path"]), members)
    return {
        (file, name): award.findtext("AwardID")
        for file, (_, members) in best.items()
        for name, data in members.items()
        if name.endswith(".xml") and (award := brute.parse(data.decode())) is not None
    }
