"""Monthly funding against a day-by-day count, and typed exports on columns built for the test."""

import datetime as dt
import os
from collections import defaultdict

import pytest

import brute
from grantlake.plans import exports, panels


def _date(text):
    for form in ("%m/%d/%Y", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text or "", form).date()
        except ValueError:
            pass


def test_funding_by_month(spark, data_root):
    folder = f"{data_root}/odd"
    runs, starts, ends, money = defaultdict(set), defaultdict(int), defaultdict(int), defaultdict(float)
    for a in brute.current(folder):
        first, last = _date(a["AwardEffectiveDate"]), _date(a["AwardExpirationDate"])
        if first is None or last is None or last < first:
            continue
        unit = (a["Directorate_Abbreviation"] or "").strip() or None
        days = (last - first).days + 1
        for n in range(days):
            key = unit, (first + dt.timedelta(n)).replace(day=1)
            runs[key].add(a["AwardID"])
            money[key] += float(brute.money(a["AwardAmount"]) or 0) / days
        starts[unit, first.replace(day=1)] += 1
        ends[unit, last.replace(day=1)] += 1
    rows = panels.active_funding_by_month(spark, folder).collect()
    assert {tuple(r)[:5] for r in rows} == {(*k, len(v), starts[k], ends[k]) for k, v in runs.items()} and len(rows) == len(runs)
    assert all(r["spending"] == pytest.approx(money[r["directorate"], r["month"]]) for r in rows)


def test_funding_accepts_both_date_forms(spark):
    rows = [("2020-01-31", "2/1/2020", "10", " A "), ("01/05/2020", "2020-01-05", "x", "A"), ("2020-03-02", "2020-03-01", "5", "A"), (None, "2020-03-01", "5", "A")]
    frame = spark.createDataFrame(rows, "AwardEffectiveDate string, AwardExpirationDate string, AwardAmount string, Directorate_Abbreviation string")
    got = sorted(tuple(r) for r in panels.monthly_funding(frame).collect())
    assert got == [("A", dt.date(2020, 1, 1), 2, 2, 1, 5.0), ("A", dt.date(2020, 2, 1), 1, 0, 1, 5.0)]


def test_export_recognises_numbers_only(spark, tmp_path):
    columns = {
        "number": ["1", " 1.0 ", "-2.50", "", None], "zip": ["01234", "2", "3", None, None], "zero": ["0", "0.5", "-0", " ", "0"],
        "long": ["1234567890123456", "1", "1", "1", "1"], "longest": ["12345678901234.5", "1", "1", "1", "1"], "none": [None, "", " ", None, None],
        "mixed": ["1", "1.0", "1.", "", "a"], "exponent": ["1e5", "1", "2", "3", "4"],
    }
    frame = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    got = {r["column_name"]: tuple(r)[2:] for r in exports.export_tables({"sheet": frame}, str(tmp_path / "out")).collect()}
    assert got == {
        "number": ("number", 5, 2, 2), "zip": ("text", 5, 2, 3), "zero": ("number", 5, 1, 2), "long": ("text", 5, 0, 2),
        "longest": ("number", 5, 0, 2), "none": ("text", 5, 3, 2), "mixed": ("text", 5, 0, 5), "exponent": ("text", 5, 0, 5),
    }
    assert sorted(os.listdir(tmp_path / "out")) == ["data_dictionary", "sheet"]
    assert [r["mixed"] for r in spark.read.parquet(str(tmp_path / "out/sheet")).collect()].count("") == 1


def test_exported_tables_are_whole(spark, data_root):
    folder = f"{data_root}/odd"
    rows = {(r["table_name"], r["column_name"]): r for r in exports.typed_table_export(spark, folder).collect()}
    for name in exports.EXPORTED:
        table = brute.table(folder, name)
        for column in table[0]:
            assert rows[name, column]["rows"] == len(table)
            if rows[name, column]["type"] != "number":
                assert rows[name, column]["distinct_values"] == len({r[column] for r in table} - {None})
