"""Jobs over the feed, coded sheets and patents against their DuckDB statements."""

import duckdb
import pytest

from grantlake.plans import patents, programmes, quality, reconcile

CASES = [
    (reconcile.stack_api_feeds, reconcile.STACK_API_FEEDS_SQL),
    (quality.candidate_keys, quality.CANDIDATE_KEYS_SQL),
    (quality.any_column_duplicates, quality.ANY_COLUMN_DUPLICATES_SQL),
    (programmes.icorps_feature_totals, programmes.ICORPS_FEATURE_TOTALS_SQL),
    (patents.patent_release_gaps, patents.PATENT_RELEASE_GAPS_SQL),
    (patents.patent_assignee_counts, patents.PATENT_ASSIGNEE_COUNTS_SQL),
]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("api_awards", "patent_assignees", "icorps_coded"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("sub", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sub, job, sql):
    folder = f"{data_root}/{sub}"
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duck(folder, sql)
    assert norm(got) == norm(want)


def test_release_calendar_size(spark, data_root):
    got = patents.patent_release_gaps(spark, f"{data_root}/sf0.001")
    assert got.count() == 835
    first = got.first()
    assert first["file_name"] == "2009/ipg090106.zip"
