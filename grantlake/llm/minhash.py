"""Groups of near-duplicate documents by one-permutation MinHash.

Each document becomes a set of hashed word shingles. One pass over the set
gives its signature: the hash range is cut into bins and each bin keeps its
smallest hash; an empty bin copies a full bin chosen by a hash of its own
number (optimal densification), so that signatures of similar sets agree bin
by bin. Runs of bins form bands, and documents that agree in a band share a
bucket.

A bucket does not emit its pairs. Its members are first compared with one
centre (a star), on their full shingle sets, which joins most families in a
number of comparisons in proportion to the members.

Links that no centre sees are found among the members of buckets that still
hold several components. Each set is ordered from rare to common shingles; two
sets above the threshold must then share a shingle near the start of both, at
places that leave room for the overlap they need. All pairs that meet this
condition and are not in one component yet are compared, so that no link
between members of a bucket is lost, however crowded it is.

Documents with equal shingle sets are one node throughout, so exact copies
never meet in a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.batches import hash_words, mix, only, steps
from grantlake.operators.graph import bipartite_components
from grantlake.sources.storage import shared_dir
from grantlake.sources.tables import read_table

BINS = 256
#: Largest share of the pairs exactly at the threshold that may share no bucket.
MISSED = 1e-5
#: Rounds of stars over shared rare shingles before all remaining pairs are compared.
STARS = 2
#: Bits of a set's parity map.
PARITY_BITS = 512
#: Slots, in bits, of the map that tells whose sets are needed.
ID_BITS = 24
#: Bucket members that one task handles.
MEMBERS = 50_000
#: Shingles are counted by this many leading bits of their hash.
COUNT_BITS = 20
#: Whether a shingle is in several sets is kept by this many.
SHARED_BITS = 26


def band_rows(similarity: float, bins: int = BINS, missed: float = MISSED) -> int:
    """The longest band for which pairs at ``similarity`` are missed at most that often."""
    return max(r for r in range(1, bins + 1) if r == 1 or (1 - similarity**r) ** (bins // r) <= missed)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; a
    shorter text is one shingle, a text without words has none."""
    words = hash_words(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    n = max(0, len(words.hash) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += words.hash[k : k + n] * factors[k]
    runs = mix(runs)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            yield mix(np.sum(words.hash[a:b] * factors[: b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` smallest hashes per set that isn't empty."""
    shift = np.uint64(64 - (bins - 1).bit_length())
    out, full = np.zeros((len(sets), bins), np.uint64), np.zeros((len(sets), bins), bool)
    for i, found in enumerate(sets):
        at = (found >> shift).astype(np.int64)
        first = np.append(True, at[1:] != at[:-1])  # the hashes are sorted: the first in a bin is its smallest
        out[i, at[first]] = found[first]
        full[i, at[first]] = True
    row, column = np.nonzero(~full)
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix(column.astype(np.uint64) * np.uint64(0x100000001B3) + np.uint64(attempt << 20)) >> shift).astype(np.int64)
        hit = full[row, source]
        out[row[hit], column[hit]] = out[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    return out


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which slots of a small table hold an odd number of its hashes, as 64-bit numbers.

    Two sets differ in at least as many hashes as their maps differ in bits.
    """
    odd = np.zeros((len(sets), PARITY_BITS), np.uint8)
    for i, found in enumerate(sets):
        odd[i] = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd, axis=1).view(np.int64)


def _sketch(width: int, similarity: float):
    rows = band_rows(similarity)
    bands = BINS // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        salt = mix(np.arange(1, rows + 1, dtype=np.uint64) + np.uint64(7))
        for step in steps(batches):
            sets = list(shingle_sets(step.column("text"), width))
            keep = [i for i, s in enumerate(sets) if len(s)]
            found = signatures([sets[i] for i in keep])[:, : bands * rows].reshape(len(keep), bands, rows)
            keys = mix((found * salt).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)
            counts = np.zeros(len(sets) + 1, np.int32)
            counts[1:][keep] = bands
            yield pa.RecordBatch.from_arrays(
                [
                    step.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), pa.array(keys.ravel())),
                    pa.FixedSizeListArray.from_arrays(pa.array(parities(sets).ravel()), PARITY_BITS // 64).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "buckets", "parity"],
            )

    return run


def _id_slots(ids: pa.Array) -> np.ndarray:
    return (mix(ids.fill_null(0).to_numpy().astype(np.int64).view(np.uint64)) >> np.uint64(64 - ID_BITS)).astype(np.int64)


def _used_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_id_slots(batch.column(0)) + 1)], ["slot"])


def _map_of(slots: DataFrame, size: int) -> np.ndarray:
    """A map of ``2**size`` bits, in which those of ``slots`` (column ``slot``, from 1) are set."""
    found = np.zeros((1 << size) // 8, np.uint8)
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")))
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _is_set(found: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (found[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _sets(width: int, wanted: np.ndarray):
    """The full sets of the documents whose ids the map ``wanted`` holds, and of a few that share their slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = _id_slots(batch.column("doc_id"))
            batch = batch.filter(pa.array(_is_set(wanted, slot)))
            for step in steps(iter([batch])):
                sets = list(shingle_sets(step.column("text"), width))
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
                yield pa.RecordBatch.from_arrays([step.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(flat))], ["node", "shingles"])

    return run


class Nodes(NamedTuple):
    """Distinct shingle sets, and how to compare them."""

    #: ``node`` and ``shingles``
    sets: DataFrame
    #: ``node``, ``n_shingles`` and ``parity``
    marks: DataFrame
    percent: int
    #: Tasks for tables of nodes and pairs, which are much smaller than the texts.
    tasks: int

    def possible(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (centre, node) without those whose sizes or parity maps rule out that they are alike."""
        side = lambda name, n, parity: self.marks.select(F.col("node").alias(name), F.col("n_shingles").alias(n), F.col("parity").alias(parity))
        bits = " + ".join(f"bit_count(p[{i}] ^ q[{i}])" for i in range(PARITY_BITS // 64))
        differ = F.greatest(F.expr(bits), F.abs(F.col("n") - F.col("m")))
        size = F.col("n") + F.col("m")
        both = pairs.join(side("node", "n", "p"), "node").coalesce(self.tasks).join(side("centre", "m", "q"), "centre").coalesce(self.tasks)
        return both.where((size - differ) * 100 >= (size + differ) * self.percent).select("centre", "node")

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (centre, node) whose full sets are alike."""
        own = self.sets.select("node", F.col("shingles").alias("a"))
        other = self.sets.select(F.col("node").alias("centre"), F.col("shingles").alias("b"))
        both = F.size(F.array_intersect("a", "b")).cast("long")
        size = F.size("a").cast("long") + F.size("b")
        return (
            self.possible(pairs)
            .join(own, "node")
            .coalesce(self.tasks)
            .join(other, "centre")
            .coalesce(self.tasks)
            .select("centre", "node", both.alias("both"), size.alias("size"))
            .where(F.col("both") * 100 >= (F.col("size") - F.col("both")) * self.percent)
            .select("centre", "node")
            .checkpoint()
        )


def _starts(shared: np.ndarray, counts: np.ndarray, percent: int):
    """The rarest shingles of each set, as many as a set of any size that is ``percent`` alike must meet.

    Those that no other set has come first; they can't meet any and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            flat = lists.flatten().to_numpy().view(np.uint64)
            found, first = [np.zeros(0, np.uint64)], []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                own = flat[a:b]
                met = _is_set(shared, (own >> np.uint64(64 - SHARED_BITS)).astype(np.int64))
                order = np.lexsort((own, counts[own >> np.uint64(64 - COUNT_BITS)], met))
                alone = len(own) - int(np.count_nonzero(met))
                found.append(own[order[alone : (b - a) * (100 - percent) // 100 + 1]])
                first.append(alone)
            taken = np.array([len(f) for f in found[1:]], np.int64)
            row = np.repeat(np.arange(len(taken)), taken)
            at = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken - np.array(first, np.int64), taken)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(found).view(np.int64)),
                    batch.column("node").take(pa.array(row)),
                    pa.array(np.diff(ends).astype(np.int64)[row]),
                    pa.array(at.astype(np.int64)),
                ],
                ["shingle", "node", "size", "at"],
            )

    return run


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (shingle, node, size, at) for the start of each set, in one order from rare to common for all sets."""
    slot = lambda bits: F.shiftrightunsigned("shingle", 64 - bits)
    shingles = sets.select(F.explode("shingles").alias("shingle"))
    repeated = shingles.groupBy((slot(SHARED_BITS) + 1).alias("slot")).count().where("count > 1")
    shared = _map_of(repeated, SHARED_BITS)
    found = shingles.groupBy(slot(COUNT_BITS).alias("slot")).count().toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("count").to_numpy()
    return sets.mapInArrow(_starts(shared, counts, percent), "shingle long, node long, size long, at long")


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _missed_links(members: DataFrame, nodes: Nodes, links: DataFrame) -> DataFrame:
    """Labels after all links between members of one bucket, of which ``links`` are known."""
    percent, few = nodes.percent, lambda df: df.coalesce(nodes.tasks)
    labels = _labels(links)
    now = few(_with_labels(members.select("node", "bucket"), labels))
    mixed = few(now.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high"))
    still = few(now.join(mixed, "bucket", "left_semi")).select("node").distinct()
    starts = _rare_shingles(few(nodes.sets.join(still, "node", "left_semi")).checkpoint(), percent)
    # Of two sets, the smaller one has the shared shingle early enough for a partner of its own size.
    early = F.expr(f"(size - at) * {100 + percent} >= {2 * percent} * size")

    def open_groups(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(early).alias("early"))
        return few(rows.join(few(groups.where("low <> high and early")), "shingle", "left_semi")).checkpoint()

    fits = F.expr(f"a.label <> b.label and least(a.size - a.at, b.size - b.at) * {100 + percent} >= {percent} * (a.size + b.size)")
    pair = (F.least("a.node", "b.node").alias("centre"), F.greatest("a.node", "b.node").alias("node"))
    rows = open_groups(few(_with_labels(starts, labels)))
    for turn in range(STARS + 1):
        first = rows.where(early)
        if turn < STARS:
            order = F.xxhash64("node", F.lit(turn))
            first = first.groupBy("shingle").agg(F.min_by(F.struct("node", "label", "size", "at"), order).alias("c")).select("shingle", "c.*")
            once = F.lit(True)
        else:  # what the links found so far have closed is not paired
            rows = open_groups(rows)
            first = rows.where(early)
            once = F.expr("a.size < b.size or a.size = b.size and a.node < b.node")
        met = first.alias("a").join(rows.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & fits & once)
        more = nodes.linked(few(few(met.select(*pair)).distinct()))
        if not more.isEmpty():
            links = links.union(more)
            labels = _labels(links)
            rows = few(_with_labels(rows.drop("label"), labels)).checkpoint()
    return labels


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Component of every document under links of at least ``similarity``.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` it is linked to, over any number of
    links, itself included) and ``kept`` (true for that smallest one). Null,
    empty and blank texts have no shingles, no links and are kept. An empty
    table gives an empty result. A row with a null id is kept unless it
    equals or resembles one with an id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = only(docs, "doc_id", "text")
    percent = round(similarity * 100)
    sketched = docs.mapInArrow(
        _sketch(width, similarity), "doc_id long, n_shingles long, set_id binary, buckets array<long>, parity array<long>"
    ).checkpoint()
    # Equal sets become one node, named by its smallest document.
    classes = sketched.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    nodes = sketched.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    members = nodes.select(F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "bucket").checkpoint()
    tasks = members.count() // MEMBERS + 1
    stars = members.where("node <> centre").select("centre", "node").coalesce(tasks).distinct().coalesce(tasks)
    wanted = _map_of(members.select("node").coalesce(tasks).mapInArrow(_used_slots, "slot long"), ID_BITS)
    sets = docs.mapInArrow(_sets(width, wanted), "node long, shingles array<long>").checkpoint()
    marks = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "parity")
    found = Nodes(sets, marks, percent, tasks)
    labels = _missed_links(members, found, found.linked(stars))
    labelled = classes.join(labels, "node", "left").select("set_id", F.coalesce("label", "node").alias("component_id"))
    return (
        sketched.select("doc_id", "n_shingles", "set_id")
        .join(labelled, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.col("component_id").isNull()).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row left of each group; of rows that share an id, one stays."""
    gone = near_duplicates(docs, width, similarity).where("not kept").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return docs.join(gone, "doc_id", "left_anti").withColumn("_nth", first).where("_nth = 1 or doc_id is null").drop("_nth")


def _labels(links: DataFrame) -> DataFrame:
    """Smallest node of the component of each linked node."""
    ends = links.select(F.explode(F.array("centre", "node")).alias("end"), F.col("centre").alias("hub"))
    return bipartite_components(ends, "end", "hub")[0].select("node", "label")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 3, 0.85)
