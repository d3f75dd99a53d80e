"""Data-quality reports: null profiles, candidate keys,
duplicate listings and the XML structure census.

Wide profiles are one aggregation over the table (one expression per
column), never a job per column.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.plans.awards import SLOT_FIELDS, investigator_slot
from grantlake.plans.ingest import AWARD_TABLE_COLUMNS
from grantlake.sources.landing import keep_first, read_awards, spread_members
from grantlake.sources.tables import API_FIELDS, SCHEMAS, read_table

# DuckDB statement of the candidate-key report over the award feed: per
# column, distinct values with null counted as one value, and row count.
CANDIDATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS \"distinct\", "
    f"count(*) AS \"rows\", count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) = count(*) AS is_key "
    f"FROM api_awards"
    for c in API_FIELDS + ["pulled_at"]
)

# DuckDB statement of the any-column duplicate listing over patent_assignees.
_PATENT_COLUMNS = [f.name for f in SCHEMAS["patent_assignees"].fields]
ANY_COLUMN_DUPLICATES_SQL = (
    "WITH d AS (SELECT DISTINCT " + ", ".join(_PATENT_COLUMNS) + " FROM patent_assignees)\n"
    "SELECT * FROM d WHERE "
    + "\n  OR ".join(
        f"EXISTS (SELECT 1 FROM (SELECT {c} AS v FROM d GROUP BY {c} HAVING count(*) > 1) AS s "
        f"WHERE s.v IS NOT DISTINCT FROM d.{c})"
        for c in _PATENT_COLUMNS
    )
)


def profile_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: its type, null count, row count and whether it is full."""
    types = dict(df.dtypes)
    one = df.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = one.unpivot(["rows"], cols, "column", "nulls")
    type_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return long.select(
        "column", type_of[F.col("column")].alias("type"), "nulls", "rows", (F.col("nulls") == 0).alias("full")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and completeness of each award table column."""
    return profile_nulls(read_awards(spark, data_dir, AWARD_TABLE_COLUMNS), AWARD_TABLE_COLUMNS)


def null_cells_by_year(spark: SparkSession, data_dir: str, min_year: int = 2000) -> DataFrame:
    """Missing cells of the three investigator slots per award year."""
    awards = read_awards(spark, data_dir, ["Investigators"]).where(F.col("Year") >= F.lit(min_year))
    cells = [investigator_slot(n, f) for n in range(1, 4) for f, _ in SLOT_FIELDS]
    nulls = sum((c.isNull().cast("int") for c in cells[1:]), cells[0].isNull().cast("int"))
    return (
        awards.groupBy("Year")
        .agg(F.count("*").alias("awards"), F.sum(nulls).cast("bigint").alias("null_cells"))
        .withColumn("cells", F.col("awards") * F.lit(len(cells)))
    )


def _digest(*values: Column) -> list[Column]:
    """Two 64-bit hashes of the values, null unlike any value; only equal values share both."""
    known = [v.isNull() for v in values]
    return [F.xxhash64(F.lit(seed), *known, *values) for seed in (0, 1)]


def hashed_cells(df: DataFrame, *carried: Column) -> DataFrame:
    """One narrow row per cell of ``df``: the place of its ``column``, the
    value's hashes ``v0`` and ``v1``, and the ``carried`` columns. Values are
    compared by these 128 bits, so that long texts never leave their task."""
    cells = []
    for place, name in enumerate(df.columns):
        first, second = _digest(df[name])
        cells.append(F.struct(F.lit(place).alias("column"), first.alias("v0"), second.alias("v1")))
    return df.select(*carried, F.inline(F.array(*cells)))


def candidate_key_report(df: DataFrame) -> DataFrame:
    """Per column: distinct values (null counted as one), rows, is_key.

    Each task sends one small row per distinct value of a column, whatever
    the value's length. A table without rows has zero distinct values, and
    every column is a key of it.
    """
    values = hashed_cells(df).distinct().groupBy("column").agg(F.count("*").alias("distinct"))
    names = F.posexplode(F.array(*[F.lit(c) for c in df.columns])).alias("place", "name")
    per = df.agg(F.count("*").alias("rows")).select("rows", names)
    found = per.join(values, F.col("place") == F.col("column"), "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)))
    return found.select(F.col("name").alias("column"), "distinct", "rows", (F.col("distinct") == F.col("rows")).alias("is_key"))


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the award feed whose values identify every row."""
    return candidate_key_report(read_table(spark, data_dir, "api_awards"))


def shares_any_value(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` that share, in at least one column, a value
    (null included) with another distinct row.

    One aggregation over the cells of all columns finds the values that a
    single distinct row holds; a row whose every cell is such a value shares
    nothing and is left out. A value that most rows hold costs one partial
    row per task, and no join runs on values.
    """
    own = [h.alias(name) for h, name in zip(_digest(*[df[c] for c in df.columns]), ("_r0", "_r1"))]
    ends = [f(r).alias(f"{r}_{end}") for r in ("_r0", "_r1") for f, end in ((F.min, "low"), (F.max, "high"))]
    held_once = hashed_cells(df, *own).groupBy("column", "v0", "v1").agg(*ends).where("_r0_low = _r0_high and _r1_low = _r1_high")
    apart = held_once.groupBy(F.col("_r0_low").alias("_r0"), F.col("_r1_low").alias("_r1")).agg(F.count("*").alias("_alone"))
    apart = apart.where(F.col("_alone") == F.lit(len(df.columns)))
    return df.distinct().select("*", *own).join(apart, ["_r0", "_r1"], "left_anti").select(*df.columns)


def any_column_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patent rows sharing a value with another row in any column."""
    return shares_any_value(read_table(spark, data_dir, "patent_assignees"))


CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("tag_path", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("attributes", T.ArrayType(T.StringType())),
        T.StructField("repeats", T.LongType()),
    ]
)


def _walk(root: ET.Element) -> dict[str, tuple[int, set, int]]:
    seen: dict[str, list] = {}
    stack = [(root, root.tag, 0)]
    while stack:
        node, path, depth = stack.pop()
        entry = seen.setdefault(path, [depth, set(), 0])
        entry[1].update(node.attrib.keys())
        entry[2] += 1
        for child in node:
            stack.append((child, f"{path}/{child.tag}", depth + 1))
    return {k: (v[0], v[1], v[2]) for k, v in seen.items()}


def _census_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"tag_path": [], "depth": [], "attributes": [], "repeats": []}
        for text in batch["xml"]:
            try:
                root = ET.fromstring(text)
            except (ET.ParseError, ValueError, TypeError):
                continue
            for path, (depth, attrs, count) in _walk(root).items():
                out["tag_path"].append(path)
                out["depth"].append(depth)
                out["attributes"].append(sorted(attrs))
                out["repeats"].append(count)
        yield pd.DataFrame(out)


def structure_census(docs: DataFrame) -> DataFrame:
    """Each element path of the well-formed documents (latest landing per
    member path): depth, attribute names, documents holding it and its
    greatest repeat count within one document.

    Documents are walked inside Arrow-batched Python tasks, one small record
    per (document, path); the census itself is a Spark aggregation.
    """
    latest = keep_first(spread_members(docs), ["member_path"], [F.col("landed_at").desc(), F.col("xml").desc()]).select("xml")
    per_doc = latest.mapInPandas(_census_batches, CENSUS_SCHEMA)
    return per_doc.groupBy("tag_path").agg(
        F.min("depth").alias("depth"),
        # Distinct attribute sets per path are few, so the set stays small.
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("attributes")))).alias("attributes"),
        F.count("*").alias("doc_count"),
        F.max("repeats").alias("max_repeats"),
    )


def xml_structure_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element paths of all award documents with depth, attributes and counts."""
    return structure_census(read_table(spark, data_dir, "award_docs"))
