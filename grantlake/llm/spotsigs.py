"""Document fingerprints from spot signatures.

Common words are spread over any running text, but not over lists, menus or
boilerplate. Each of them is an anchor, and the content words that follow it
form a short chain; anchor and chain together are one signature. The set of
a document's signatures is its fingerprint, and Jaccard similarity compares
two fingerprints.

Two sets can only be alike if their sizes are. Fingerprints are therefore
partitioned by set length, an exact join on each set's rarest signatures finds
candidates in the same and the next partition only, and the comparison stops
where the sizes rule a pair out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.batches import LETTERS, hash_words, mix, only, steps
from grantlake.sources.tables import read_table

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on that the this to was were with "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au avec ce dans des du en est et il la le les par pas pour que qui sur un une "
    "al con de del el es las lo los no por se su una y"
).split()
#: Content words in a chain, and every how manieth after the anchor is taken.
CHAIN = 2
DISTANCE = 1


def signature_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct signatures of each text.

    A text with words but without a complete chain has one signature, of all
    its words. A text without words has none.
    """
    words = hash_words(pc.utf8_lower(pa.array(texts, pa.large_string())), LETTERS)
    anchor = np.isin(words.hash, hash_words(pa.array([" ".join(ANCHORS)])).hash)
    content = np.flatnonzero(~anchor)
    at = np.flatnonzero(anchor)
    after = np.searchsorted(content, at)
    last = after + (CHAIN - 1) * DISTANCE
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    fits = last < len(content)
    at, after, last = at[fits], after[fits], last[fits]
    inside = row[content[last]] == row[at]
    at, after = at[inside], after[inside]
    found = words.hash[at]
    for k in range(CHAIN):
        found = mix(found * np.uint64(31) + words.hash[content[after + k * DISTANCE]])
    ends = np.searchsorted(row[at], np.arange(len(texts) + 1))
    sets = []
    for i in range(len(texts)):
        own = np.sort(found[ends[i] : ends[i + 1]])
        if not len(own) and words.first[i] < words.first[i + 1]:
            all_words = words.hash[words.first[i] : words.first[i + 1]]
            own = mix(np.sum(mix(all_words + np.arange(len(all_words), dtype=np.uint64)), keepdims=True))
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets (two empty ones are equal); 0 if their sizes rule out ``least``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared)


def digest(signatures: np.ndarray) -> str:
    """A short name for a set of signatures; equal sets have equal names."""
    return hashlib.blake2b(signatures.tobytes(), digest_size=16).hexdigest()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``signatures`` (sorted) of every whole text.

    Null, empty and blank texts have no signatures. Other columns are ignored,
    repeated rows give equal rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            sets = signature_sets([t or "" for t in step.column("text").to_pylist()])
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            flat = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
            columns = [step.column("doc_id"), pa.array([digest(s) for s in sets]), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "signatures"])

    return only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string, signatures array<long>")


def similar_fingerprints(found: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints that are at least that alike.

    ``found`` is a result of ``fingerprints``. Equal fingerprints count once.
    Returns ``a``, ``b`` (``a`` < ``b``) and ``likeness``. Every such pair is
    found: two sets that alike share one of their rarest signatures, of which
    each set brings as many as the threshold demands.
    """
    sets = found.where("size(signatures) > 0").groupBy("fingerprint").agg(F.first("signatures").alias("signatures"))
    sets = sets.withColumn("part", F.floor(F.log(F.size("signatures").cast("double")) / log(1 / least)))
    each = sets.select("fingerprint", "part", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    common = each.groupBy("signature").agg(F.count("*").alias("seen"))
    ordered = each.join(common, "signature").groupBy("fingerprint", "part", "n").agg(
        F.sort_array(F.collect_list(F.struct("seen", "signature"))).alias("rare")
    )
    n_rare = F.col("n") - F.ceil(F.col("n") * least).cast("int") + 1
    keys = ordered.select("fingerprint", "part", F.explode(F.slice("rare", F.lit(1), n_rare)["signature"]).alias("signature"))
    # The smaller set looks into its own partition and the next.
    left = keys.select(F.col("fingerprint").alias("x"), "signature", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    pairs = left.join(keys.select(F.col("fingerprint").alias("y"), "signature", "part"), ["signature", "part"]).where("x <> y")
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    side = lambda name: sets.select(F.col("fingerprint").alias(name), F.col("signatures").alias(f"{name}_set"))
    small, large = F.least(F.size("a_set"), F.size("b_set")), F.greatest(F.size("a_set"), F.size("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(small >= large * least)
        .select("a", "b", (both / (small + large - both)).alias("likeness"))
        .where(F.col("likeness") >= least)
    )


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in tasks that hold ranges of ids, each with the row that follows its last one.

    The row that opens a range also goes to the task before it, sorted last
    and marked ``ahead``; the very first row follows the last of all.
    """
    docs = docs.withColumn("_order", F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))))
    docs = docs.withColumn("_number", F.col("_order").cast("double"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = [i / n for i in range(1, n)] or [0.5]
    low, cuts = docs.agg(F.min("_number"), F.percentile_approx("_number", wanted, 10 * n)).first()
    # Each range opens at an id that exists, so none is empty.
    cuts = sorted({c for c in cuts or [] if c > low} if n > 1 else ())
    ranges = Bucketizer(splits=[-inf, *cuts, inf], inputCol="_number", outputCol="_range") if cuts else None
    docs = ranges.transform(docs) if ranges else docs.withColumn("_range", F.lit(0))
    docs = docs.withColumn("_range", F.col("_range").cast("int"))
    opening = [r[0] for r in docs.groupBy("_range").agg(F.min("_order")).select(F.col("min(_order)")).collect()]
    places = F.array(F.struct(F.col("_range").alias("task"), F.lit(False).alias("ahead")))
    before = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(cuts) + 1)).alias("task"), F.lit(True).alias("ahead"))
    places = F.when(F.col("_order").isin(opening), F.array_append(places, before)).otherwise(places)
    docs = docs.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    return docs.repartitionById(len(cuts) + 1, F.col("task")).sortWithinPartitions("ahead", "doc_id", "text").drop("task")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edited text has its last half (rounded down) replaced by as many
    characters from the start of the next document, or all it has; documents
    follow each other by ``doc_id``, the first after the last. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited and to the next text's fingerprint). A null text counts as empty; a
    null id comes first; rows with one id follow each other by text.
    """
    names = "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next".split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the last row, until the next one comes
        for step in steps(batches):
            texts = [t or "" for t in step.column("text").to_pylist()]
            ahead = step.column("ahead").to_pylist()
            if True in ahead:  # of rows that share the opening id, the first follows
                texts = texts[: ahead.index(True) + 1]
            rows = list(zip(step.column("doc_id").to_pylist(), texts, signature_sets(texts), ahead, strict=False))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[3]]
            if not pairs:
                continue
            edited = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in pairs]
            columns = [
                [
                    a[0],
                    len(a[1]),
                    hashlib.sha256(text.encode()).hexdigest(),
                    digest(a[2]),
                    digest(signatures),
                    likeness(a[2], signatures),
                    likeness(a[2], b[2]),
                ]
                for (a, b), text, signatures in zip(pairs, edited, signature_sets(edited), strict=True)
            ]
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*columns, strict=True), types, strict=True)], names)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_next(only(docs, "doc_id", "text")).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edited(read_table(spark, data_dir, "documents"))
