"""Small frame-level helpers every report uses: projection with renames,
type inference by trial parsing, constant fills, ordered picks, stacking
and shared keys. All are single DataFrame operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.columns import blank_to_null


def project(
    df: DataFrame,
    cols: list[str] | None = None,
    renames: dict[str, str] | None = None,
    front: list[str] | None = None,
    suffix: str = "",
) -> DataFrame:
    """Select ``cols`` (all when None), rename by ``renames``, move
    ``front`` columns first and append ``suffix`` to every name."""
    out = df.select(*(cols or df.columns))
    if renames:
        out = out.withColumnsRenamed(renames)
    if front:
        out = out.select(*front, *[c for c in out.columns if c not in front])
    if suffix:
        out = out.toDF(*[c + suffix for c in out.columns])
    return out


def shared_columns(a: DataFrame, b: DataFrame) -> list[str]:
    """Columns both frames hold, in the order of ``a``."""
    other = set(b.columns)
    return [c for c in a.columns if c in other]


def infer_numeric(df: DataFrame) -> DataFrame:
    """Text columns that hold nothing but numbers become ``double``, decided with one aggregation over the table.

    A number is an optional minus sign and digits, optionally with a point and
    more digits, at most 15 in all, so that it survives exactly; white space
    around it is ignored. One value with a needless leading zero, such as a ZIP
    code, keeps its column text, and so does a column without any value. Blanks
    of a numeric column become null.
    """
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not strings:
        return df
    number = r"^(?=(?:[^0-9]*[0-9]){1,15}[^0-9]*$)-?(0|[1-9][0-9]*)([.][0-9]+)?$"
    # Blank and null values don't count; bool_and over none is null.
    numeric = df.agg(*[F.bool_and(blank_to_null(c).rlike(number)).alias(c) for c in strings]).first()
    return df.select(*[blank_to_null(c).try_cast("double").alias(c) if c in strings and numeric[c] else F.col(c) for c in df.columns])


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls of each named column with its constant."""
    return df.fillna(values)


def sort_by_columns(df: DataFrame, columns: list[str], ascending: list[bool]) -> DataFrame:
    """Multi-key sort with a direction per key; nulls last either way."""
    keys: list[Column] = [
        F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in zip(columns, ascending)
    ]
    return df.orderBy(*keys)


def first_n(df: DataFrame, n: int, order: list[Column], offset: int = 0) -> DataFrame:
    """Rows ``offset`` to ``offset + n`` under ``order`` (a top-k report)."""
    return df.orderBy(*order).offset(offset).limit(n)


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union of ``frames`` by column name; columns a frame lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def stack_distinct(frames: list[DataFrame]) -> DataFrame:
    """``stack`` without whole-row repeats."""
    return stack(frames).distinct()


def common_keys(a: DataFrame, b: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keys present in both frames, and each frame cut down to them."""
    keys = a.select(key).intersect(b.select(key))
    return keys, a.join(keys, key, "left_semi"), b.join(keys, key, "left_semi")
