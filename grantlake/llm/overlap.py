"""Benchmark passages inside documents, by a prefix-filtered join of word shingles.

An item is cut into windows of ten words, and a window into shingles of three.
A document holds a window only if it holds all of its shingles, so looking up a
single one is enough to find every candidate: the rarest, by counts over all
documents. Each candidate brings the words around it along. It must leave room
for the window's words before and after the shingle, and the words at that
place are compared with the whole window.

Counts and the set of shingles looked up are tables of fixed size, indexed by
the first bits of a hash, so what tasks are sent does not grow with documents
or items. A shingle that very many documents hold is joined in several parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.batches import Words, hash_words, mix, only, steps
from grantlake.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
#: Shingles are counted by this many leading bits of their hash.
COUNT_BITS = 22
#: Occurrences of a shingle that one task joins.
PART = 20_000


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
    return table


IN_WORD = _word_bytes()


def shingles(words: Words, width: int) -> np.ndarray:
    """A hash of the ``width`` words from every word on, also across texts."""
    n = max(0, len(words.hash) - width + 1)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += words.hash[k : k + n] * factors[k]
    return mix(total)


def slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _places(words: Words, width: int) -> np.ndarray:
    """The words from which ``width`` words of the same text follow."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.arange(max(0, len(text) - width + 1))
    return at[text[at] == text[at + width - 1]] if len(at) else at


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's windows, as the hashes of their words."""
    for step in steps(batches):
        words = hash_words(step.column("text"), IN_WORD)
        items, found = [], []
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            for at in range(a, max(b - WINDOW + 1, min(a + 1, b))):
                items.append(i)
                found.append(words.hash[at : min(at + WINDOW, b)].view(np.int64))
        yield pa.RecordBatch.from_arrays([step.column("item_id").take(pa.array(items, pa.int64())), pa.array(found, pa.list_(pa.int64()))], ["item_id", "words"])


def _of_window(window: np.ndarray) -> tuple[int, np.ndarray]:
    """A window's shingle width (less than ``SHINGLE`` if it has fewer words) and shingles."""
    width = min(SHINGLE, len(window))
    empty = np.zeros(0, np.int64)
    return width, shingles(Words(np.asarray(window).view(np.uint64), empty, empty, empty), width)


def _used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots and widths of all shingles of windows."""
    for batch in batches:
        found = [_of_window(w.values.to_numpy()) for w in batch.column("words")]
        width = np.repeat([w for w, _ in found], [len(s) for _, s in found]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(slots(np.concatenate([np.zeros(0, np.uint64), *[s for _, s in found]]))), pa.array(width)], ["slot", "width"])


def _counted(wanted: np.ndarray, widths: list[int]):
    """How often the shingles in ``wanted`` slots occur in the documents of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for step in steps(batches):
            words = hash_words(step.column("text"), IN_WORD)
            for width in widths:
                found = slots(shingles(words, width)[_places(words, width)])
                np.add.at(counts, found[wanted[found]], 1)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], ["slot", "n"])

    return run


def _rarest(counts: np.ndarray):
    """Each window with its rarest shingle, that one's place in it, and the parts in which it is joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, at, parts = [], [], []
            for window in batch.column("words"):
                _, found = _of_window(window.values.to_numpy())
                n = counts[slots(found)]
                best = int(np.lexsort((found, n))[0])
                token.append(found[best].astype(np.int64))
                at.append(best)
                parts.append(int(n[best]) // PART + 1)
            columns = [pa.array(token, pa.int64()), pa.array(at, pa.int32()), pa.array(parts, pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "token", "at", "parts"])

    return run


def _candidates(wanted: np.ndarray, counts: np.ndarray, widths: list[int]):
    """Every document's number of words, and the shingles in ``wanted`` slots with the words around them."""
    around = np.arange(1 - WINDOW, WINDOW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for step in steps(batches):
            words = hash_words(step.column("text"), IN_WORD)
            size = np.diff(words.first)
            text = np.repeat(np.arange(len(size)), size)
            token, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for width in widths:
                places = _places(words, width)
                found = shingles(words, width)[places]
                hit = wanted[slots(found)]
                token.append(found[hit])
                at.append(places[hit])
            token, at = np.concatenate(token), np.concatenate(at)
            order = np.argsort(text[at], kind="stable")
            token, at = token[order], at[order]
            near = at[:, None] + around
            inside = (near >= words.first[text[at], None]) & (near < words.first[text[at] + 1, None])
            context = np.where(inside, words.hash[np.clip(near, 0, max(0, len(text) - 1))] if len(text) else np.zeros(near.shape, np.uint64), 0)
            part = mix(at.astype(np.uint64) + np.uint64(row)) % (counts[slots(token)] // PART + 1).astype(np.uint64)
            spots = pa.StructArray.from_arrays(
                [
                    pa.array(token.view(np.int64)),
                    pa.array(part.astype(np.int32)),
                    pa.array(at - words.first[text[at]]),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(around), pa.int32()), pa.array(context.ravel().view(np.int64))),
                ],
                ["token", "part", "place", "context"],
            )
            ends = pa.array(np.searchsorted(text[at], np.arange(len(size) + 1)), pa.int32())
            rows = pa.array(row + np.arange(len(size)))
            yield pa.RecordBatch.from_arrays(
                [rows, step.column("doc_id"), pa.array(size.astype(np.int64)), pa.ListArray.from_arrays(ends, spots)], ["row", "doc_id", "n_words", "spots"]
            )
            row += len(size)

    return run


def _table_of(rows: DataFrame, kind: type) -> np.ndarray:
    """A table of all slots from rows (slot, value)."""
    found = rows.toArrow()
    table = np.zeros(1 << COUNT_BITS, kind)
    table[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return table


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document stands in passages of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case. An item's windows are all
    its runs of ten words; a shorter item is one window, and one without words
    has none. Returns for each row of ``docs`` ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any window's occurrence), ``n_items`` and
    ``items`` (the ids, as sorted text, of items with such windows).

    A null text has no words. Repeated documents are judged alike, each in a
    row of its own. Rows of ``items`` that share an id are one item; a hit by
    an item without an id counts in ``n_hit`` only. Empty tables are fine.
    """
    docs, items = only(docs, "doc_id", "text"), only(items, "item_id", "text").withColumn("item_id", F.col("item_id").cast("string"))
    windows = items.mapInArrow(_windows, "item_id string, words array<long>").distinct()
    used = windows.mapInArrow(_used, "slot long, width long")
    widths = sorted(r["width"] for r in used.select("width").distinct().collect())
    wanted = _table_of(used.select("slot", F.lit(True)).distinct(), bool)
    counted = docs.mapInArrow(_counted(wanted, widths), "slot long, n long").groupBy("slot").agg(F.sum("n"))
    counts = _table_of(counted, np.int64)
    keys = windows.mapInArrow(_rarest(counts), "item_id string, words array<long>, token long, at int, parts int")
    prefix = _table_of(keys.select(F.shiftrightunsigned("token", 64 - COUNT_BITS).alias("slot"), F.lit(True)).distinct(), bool)
    keys = keys.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    spot = "struct<token: long, part: int, place: long, context: array<long>>"
    found = docs.mapInArrow(_candidates(prefix, counts, widths), f"row long, doc_id long, n_words long, spots array<{spot}>")
    found = found.select("row", "doc_id", "n_words", F.explode_outer("spots").alias("spot")).select("row", "doc_id", "n_words", "spot.*")
    # Documents without a candidate are spread by their row, as they all lack a shingle.
    found = found.withColumn("part", F.coalesce("part", -1 - F.pmod("row", F.lit(1 << 20)).cast("int")))
    size = F.size("words")
    start = F.col("place") - F.col("at")
    fits = (start >= 0) & (start + size <= F.col("n_words"))
    same = F.slice("context", F.lit(WINDOW) - F.col("at"), size) == F.col("words")
    met = found.join(keys.withColumnRenamed("token", "key").withColumnRenamed("part", "key_part"), (F.col("token") == F.col("key")) & (F.col("part") == F.col("key_part")) & fits & same, "left")
    spans = F.sort_array(F.collect_set(F.when(size > 0, F.struct(start.alias("start"), (start + size).alias("end")))))
    judged = met.groupBy("row", "doc_id", "n_words").agg(spans.alias("spans"), F.sort_array(F.collect_set(F.when(size > 0, F.col("item_id")))).alias("items"))
    add = lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n"),
    )
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate("spans", F.struct(zero.alias("end"), zero.alias("n")), add)["n"]
    return judged.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items")


def document_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
