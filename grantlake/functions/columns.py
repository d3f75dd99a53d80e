"""Scalar Column expressions used across the award jobs.

Every function takes and returns a ``pyspark.sql.Column`` and compiles to
built-in Spark expressions, so all of them stay inside whole-stage codegen.
ANSI mode is assumed: parsing uses ``try_*`` variants so that bad input
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Java regex with Unicode character classes, so that \s also covers
# non-breaking and other Unicode spaces, as Python's str.strip() does.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Money is held as decimal with two places.
MONEY = "decimal(18,2)"

# Duration buckets in years: left-closed bins and their labels.
DURATION_EDGES = [0.0, 2.0, 5.0, 10.0, 15.0]
DURATION_LABELS = ["0-2", "2-5", "5-10", "10-15"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, newlines too)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c: ColumnOrName) -> Column:
    """The stripped text, or null when it is empty or the input is null."""
    s = strip(c)
    return F.when(s != "", s)


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is null or only whitespace."""
    return F.coalesce(strip(c) == "", F.lit(True))


def normalize_name(c: ColumnOrName) -> Column:
    """Name used for roster matching: trimmed, lower-cased, en dash to hyphen,
    curly single quotes to straight ones. Null stays null."""
    return F.translate(F.lower(strip(c)), "–‘’", "-''")


def squash_name(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased name with each run of whitespace as one space."""
    return F.regexp_replace(F.lower(strip(c)), r"(?U)\s+", " ")


def main_domain(email: ColumnOrName) -> Column:
    """Last two dot-labels of the text between the first and second '@'.

    Case and spaces are kept; null when there is no '@'.
    ``a@CS.Example.edu`` gives ``Example.edu``; ``a@`` gives ``''``.
    """
    e = _col(email)
    return F.when(e.contains("@"), F.substring_index(F.split_part(e, F.lit("@"), F.lit(2)), ".", -2))


def final_extension(email: ColumnOrName) -> Column:
    """Last two dot-labels after the last '@', trimmed and lower-cased.

    Without an '@' the whole text is used.
    """
    e = _col(email)
    return F.substring_index(F.lower(strip(F.substring_index(e, "@", -1))), ".", -2)


def valid_email(email: ColumnOrName) -> Column:
    """Text, '@', text, '.', text at the start of the value; null is false."""
    return F.coalesce(_col(email).rlike(r"^[^@]+@[^@]+\.[^@]+"), F.lit(False))


def zip_prefix(c: ColumnOrName) -> Column:
    """Trimmed ZIP code cut to its first five characters; no padding."""
    return F.substring(strip(c), 1, 5)


def zip_pad(c: ColumnOrName) -> Column:
    """Text before the first hyphen, left-padded with zeros to five
    characters and never shortened. Null stays null."""
    head = F.substring_index(_col(c), "-", 1)
    return F.lpad(head, F.greatest(F.length(head), F.lit(5)), "0")


def pad5(c: ColumnOrName) -> Column:
    """Left-pad to five characters with zeros, never shortening."""
    s = _col(c)
    return F.lpad(s, F.greatest(F.length(s), F.lit(5)), "0")


def location(city: ColumnOrName, state: ColumnOrName) -> Column:
    """``City, State``; null when either part is null."""
    return F.concat(_col(city), F.lit(", "), _col(state))


def to_money(c: ColumnOrName) -> Column:
    """Amount text as decimal(18,2); anything that does not parse is null."""
    return _col(c).try_cast(MONEY)


def clean_flag(c: ColumnOrName) -> Column:
    """Hand-coded flag as an integer: digits-only text gives that number,
    ``'1.0'`` gives 1, everything else (null, empty, ``-1``, ``x``) gives 0."""
    s = _col(c)
    return (
        F.when(s.rlike(r"\A[0-9]+\z"), F.coalesce(s.try_cast("int"), F.lit(0)))
        .when(s == "1.0", F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def parse_date(c: ColumnOrName, iso: bool = False) -> Column:
    """US ``MM/dd/yyyy`` date text (single-digit month and day accepted), and
    with ``iso`` also ``yyyy-MM-dd``; unparsable text gives null."""
    us = F.try_to_date(_col(c), "M/d/yyyy")
    return F.coalesce(us, F.try_to_date(_col(c), "yyyy-MM-dd")) if iso else us


def years_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Days from ``start`` to ``end`` over 365.25."""
    return F.datediff(_col(end), _col(start)) / F.lit(365.25)


def bucket(c: ColumnOrName, edges=DURATION_EDGES, labels=DURATION_LABELS) -> Column:
    """Left-closed bins ``[edges[i], edges[i+1])`` labelled ``labels[i]``;
    values outside every bin, and null, give null."""
    v = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v >= F.lit(lo)) & (v < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cosine(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Cosine similarity of two equal-length numeric arrays, in double.
    A zero vector gives null rather than NaN."""
    a, b = _col(a), _col(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    den = na * nb
    return F.when(den > 0, dot / den)


def archive_year(archive: ColumnOrName) -> Column:
    """Year of an archive file name: the stem before the first dot as an
    integer, null when it is not all digits (``Historical.zip``)."""
    stem = F.substring_index(_col(archive), ".", 1)
    return F.when(stem.rlike(r"^[0-9]+$"), stem.try_cast("int"))
