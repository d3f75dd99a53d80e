"""Patent assignee reports: weekly release coverage and assignee counts.

Weekly bulk files are released every Tuesday and named
``YYYY/ipgYYMMDD.zip``. The calendar of expected files is generated by
Spark (``sequence`` of dates, 53 rows per year, so its size is bounded by
the year range) and joined to the landed rows' per-file counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.aggregate import value_counts
from grantlake.sources.tables import read_table

# DuckDB statement of the weekly release coverage for 2009-2024, over the
# patent_assignees table; tests compare the Spark job with it.
PATENT_RELEASE_GAPS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS release_date
  FROM generate_series(TIMESTAMP '2009-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS t(d)
  WHERE dayofweek(d) = 2
), named AS (
  SELECT release_date,
         strftime(release_date, '%Y') || '/ipg' || strftime(release_date, '%y%m%d') || '.zip' AS file_name
  FROM days
), counts AS (
  SELECT source_file, count(*) AS n FROM patent_assignees GROUP BY source_file
)
SELECT named.release_date, named.file_name, counts.n IS NOT NULL AS landed, coalesce(counts.n, 0) AS rows
FROM named LEFT JOIN counts ON counts.source_file = named.file_name
ORDER BY named.release_date
"""

# DuckDB statement of the assignee frequency report.
PATENT_ASSIGNEE_COUNTS_SQL = """
SELECT ee_name, count(*) AS patents
FROM patent_assignees
WHERE ee_name IS NOT NULL
GROUP BY ee_name
ORDER BY patents DESC, ee_name
"""


def release_calendar(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """Every Tuesday from the first of ``start_year`` to the last of
    ``end_year``, with the bulk file name released that day."""
    first = F.next_day(F.make_date(F.lit(start_year), F.lit(1), F.lit(1)) - F.expr("INTERVAL 1 DAY"), "Tue")
    last = F.next_day(F.make_date(F.lit(end_year), F.lit(12), F.lit(31)) - F.expr("INTERVAL 7 DAYS"), "Tue")
    days = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("release_date"))
    return days.withColumn(
        "file_name",
        F.concat(F.date_format("release_date", "yyyy"), F.lit("/ipg"), F.date_format("release_date", "yyMMdd"), F.lit(".zip")),
    )


def release_gaps(patents: DataFrame, start_year: int = 2009, end_year: int = 2024) -> DataFrame:
    """Each expected weekly file, whether it landed and its row count."""
    counts = patents.groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("rows"))
    cal = release_calendar(patents.sparkSession, start_year, end_year)
    out = cal.join(counts, "file_name", "left").fillna(0, subset=["rows"])
    return out.select("release_date", "file_name", (F.col("rows") > 0).alias("landed"), "rows").orderBy("release_date")


def patent_release_gaps(spark: SparkSession, data_dir: str, start_year: int = 2009, end_year: int = 2024) -> DataFrame:
    """Weekly patent files expected between two years and whether each landed."""
    return release_gaps(read_table(spark, data_dir, "patent_assignees"), start_year, end_year)


def patent_assignee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact assignee name, most frequent first."""
    patents = read_table(spark, data_dir, "patent_assignees").where(F.col("ee_name").isNotNull())
    return value_counts(patents, "ee_name", "ee_name", "patents")
