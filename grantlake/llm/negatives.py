"""Hard negatives for contrastive training, found through angles to reference directions.

A hard negative of an anchor and a positive has another label and scores a
little below the positive. Scores are integer inner products, so they are the
same on every machine.

Every vector's angles to a few reference directions are stored. If an anchor
stands at angle a to a direction and a vector at angle b, their own angle lies
between |a - b| and a + b. Each wanted range of scores, divided by the norms,
is a range of cosines, and so a window in the order of one stored angle; only
vectors inside it are scored. A window is narrow where a direction passes
close by the anchor, so directions are taken from the middle of the data's own
clusters, and each anchor uses its nearest. Windows are widened by more than
the rounding of their bounds, so none leaves out a vector that belongs there.

Rows and anchors are cut into blocks by a hash of their id, and each pair of
blocks is one task, whatever the labels' sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.batches import only

#: Reference directions, and the vectors they are fitted on.
DIRECTIONS = 16
SAMPLE = 4096
#: Components in a block of rows and in one of anchors.
ROWS = 1 << 19
ANCHORS = 1 << 21
#: Anchors scored together; their windows are joined.
TOGETHER = 64
#: Angles are stored as floats; this is above their rounding and that of the bounds.
SLACK = 1e-6
SCALE = 256
#: Integers up to here are exact as doubles.
EXACT = 2.0**53


def matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def whole(vectors: np.ndarray) -> np.ndarray:
    """The components as scores count them: in steps of 1 / ``SCALE``, rounded down."""
    return np.floor(vectors.astype(np.float64) * SCALE)


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` at length one; one without a direction stays zero."""
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norm, norm, 1)


def directions(sample: np.ndarray, n: int = DIRECTIONS, rounds: int = 8) -> np.ndarray:
    """Up to ``n`` centres of the clusters in ``sample``, at length one."""
    points = unit(sample)
    centres = points[:n]
    for _ in range(rounds if len(points) else 0):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(np.any(sums, axis=1, keepdims=True), unit(sums), centres)
    return centres


def angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit(vectors) @ centres.T, -1, 1)).astype(np.float32)


class Block:
    """Rows of one task in the order of each stored angle."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, stored: np.ndarray):
        self.ids, self.labels, self.vectors, self.stored = ids, labels, vectors, stored
        self.norm = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = (self.norm.min(), self.norm.max()) if len(ids) else (0.0, 0.0)
        self.orders: dict[int, np.ndarray] = {}

    def order(self, direction: int) -> np.ndarray:
        if direction not in self.orders:
            self.orders[direction] = np.argsort(self.stored[:, direction], kind="stable")
        return self.orders[direction]

    def window(self, direction: int, angle: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The rows that can score from ``low`` to ``high`` with any of some anchors (``angle`` to ``direction``, ``norm``)."""
        with np.errstate(divide="ignore", invalid="ignore"):
            # The widest angle is that of the lowest score with the longest row; from 0 on down, any angle will do.
            widest = np.where(low > 0, np.arccos(np.clip(low / (norm * self.longest), 0, 1)), np.pi)
            narrowest = np.where((high >= 0) & (norm * self.shortest > 0), np.arccos(np.clip(high / (norm * self.shortest), 0, 1)), 0)
        first = np.maximum(angle - widest, narrowest - angle).min() - SLACK
        last = np.minimum(angle + widest, 2 * np.pi - angle - narrowest).max() + SLACK
        order = self.order(direction)
        own = self.stored[order, direction]
        return order[np.searchsorted(own, first) : np.searchsorted(own, last, "right")]

    def score(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of ``anchors`` with ``rows`` of the block."""
        most = np.linalg.norm(anchors, axis=1).max() * self.longest
        kind = np.float64 if most < EXACT else np.int64
        return (anchors.astype(kind) @ self.vectors[rows].astype(kind).T).astype(np.int64)


def _groups(anchors: pa.Table, direction: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of anchors that share their nearest direction, in groups of at most ``TOGETHER``."""
    order = np.argsort(direction, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(direction[order])) + 1):
        for at in range(0, len(own), TOGETHER):
            yield int(direction[own[0]]), own[at : at + TOGETHER]


def _first_of_each(table: pa.Table) -> pa.Table:
    """One row of each id: that with the smallest label and vector."""
    ids = table.column("id").to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table
    order = np.lexsort((*matrix(table.column("vector")).T[::-1], table.column("label").to_numpy(), ids))
    return table.take(order[np.append(True, np.diff(ids[order]) != 0)])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return table.column("id").to_numpy(), table.column("label").to_numpy(), whole(matrix(table.column("vector"))), matrix(table.column("angles"))


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({k: np.concatenate([np.zeros(0, np.int64), *v]).astype(np.int64) for k, v in columns.items()})


def _positives(n: int):
    """The ``n`` best rows of the anchor's own label in a block."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"anchor_id": [], "id": [], "score": []}
        if not len(anchors) or not len(rows):
            return _table(out)
        ids, labels, vectors, stored = _unpack(anchors)
        own_ids, own_labels, own_vectors, own_stored = _unpack(rows)
        for label in np.unique(labels):
            same = own_labels == label
            block = Block(own_ids[same], own_labels[same], own_vectors[same], own_stored[same])
            mine = np.flatnonzero(labels == label)
            if not len(block.ids):
                continue
            for direction, group in _groups(anchors, stored[mine].argmin(axis=1)):
                group = mine[group]
                angle, norm = stored[group, direction], np.linalg.norm(vectors[group], axis=1)
                # The rows next to the anchors in the order of the angle give a score that the best must reach.
                order = block.order(direction)
                middle = np.searchsorted(block.stored[order, direction], np.median(angle))
                near = order[max(0, middle - 4 * n) : middle + 4 * n]
                first = np.where(block.ids[near] == ids[group, None], np.iinfo(np.int64).min, block.score(vectors[group], near))
                reached = np.sort(first, axis=1)[:, -n] if len(near) > n else np.full(len(group), np.iinfo(np.int64).min)
                seen = block.window(direction, angle, norm, reached.astype(np.float64), np.full(len(group), np.inf))
                scores = block.score(vectors[group], seen)
                for i, a in enumerate(group):
                    fits = np.flatnonzero((scores[i] >= reached[i]) & (block.ids[seen] != ids[a]))
                    best = fits[np.lexsort((block.ids[seen[fits]], -scores[i, fits]))[:n]]
                    out["anchor_id"].append(np.full(len(best), ids[a]))
                    out["id"].append(block.ids[seen[best]])
                    out["score"].append(scores[i, best])
        return _table(out)

    return run


def _negatives(n: int, low: int, high: int):
    """The ``n`` best rows of other labels in a block, for each positive of an anchor."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ("anchor_id", "positive_id", "positive_score", "id", "score")
        out: dict[str, list[np.ndarray]] = {k: [] for k in names}
        if not len(anchors) or not len(rows):
            return _table(out)
        ids, labels, vectors, stored = _unpack(anchors)
        block = Block(*_unpack(rows))
        positives = anchors.column("positives").to_pylist()
        # Whole numbers in the range are those from the first to the last, rounded inwards.
        ranges = [[(-(-low * p["score"] // 100), high * p["score"] // 100) for p in own] for own in positives]
        lowest = np.array([min(a for a, _ in r) for r in ranges], np.float64)
        highest = np.array([max(b for _, b in r) for r in ranges], np.float64)
        for direction, group in _groups(anchors, stored.argmin(axis=1)):
            angle, norm = stored[group, direction], np.linalg.norm(vectors[group], axis=1)
            seen = block.window(direction, angle, norm, lowest[group], highest[group])
            scores = block.score(vectors[group], seen)
            for i, a in enumerate(group):
                fits = np.flatnonzero((scores[i] >= lowest[a]) & (scores[i] <= highest[a]) & (block.labels[seen] != labels[a]))
                fits = fits[np.lexsort((block.ids[seen[fits]], -scores[i, fits]))]
                own = scores[i, fits]
                for positive, (least, most) in zip(positives[a], ranges[a], strict=True):
                    start = np.searchsorted(-own, -most)
                    best = slice(start, max(start, min(start + n, np.searchsorted(-own, -least, "right"))))
                    found = fits[best]
                    values = (ids[a], positive["id"], positive["score"], block.ids[seen[found]], own[best])
                    for name, value in zip(names, values, strict=True):
                        out[name].append(np.broadcast_to(value, len(found)))
        return _table(out)

    return run


def _prepare(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = angles(whole(matrix(batch.column("vector"))), centres)
                ends = pa.array(np.arange(len(found) + 1) * len(centres), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*batch.schema.names, "angles"])

    return run


def usable(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that have all of it."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)) & (F.size("embedding") > 0))
    return rows.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))


def hard_negatives(
    rows: DataFrame, every: int = 50, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Anchors are the rows whose id ``every`` divides; all rows are
    searched. An anchor's positives are its ``n_positives`` best-scoring other
    rows of its label. A positive's negatives are the ``n_negatives``
    best-scoring rows of other labels with ``low`` to ``high`` percent of its
    score. Equal scores go by the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id or label,
    or with a null, empty or non-finite vector take no part. Of rows that share
    an id, the one with the smallest label and vector counts. Vectors shorter
    than the longest count as filled up with zeros. An anchor without positives, a positive
    without negatives and an empty table give no rows.
    """
    found = usable(only(rows, "vec_id", "label", "embedding"))
    count, width = found.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    kind = found.schema["vector"].dataType.simpleString()
    zeros = F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")).cast(kind)
    found = found.withColumn("vector", F.when(F.size("vector") < width, F.concat("vector", zeros)).otherwise(F.col("vector")))
    sample = found.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    centres = directions(whole(matrix(sample.column("vector")))) if len(sample) else np.ones((1, width))
    found = found.mapInArrow(_prepare(centres), f"id long, label long, vector {kind}, angles array<float>")

    row_blocks, anchor_blocks = -(-count * width // ROWS) or 1, -(-count * width // (ANCHORS * every)) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = found.withColumns({"x": dealt(row_blocks), "y": to_all(anchor_blocks)}).groupBy("x", "y")
    anchors = found.where(F.col("id") % every == 0)

    def search(anchors: DataFrame, run, schema: str) -> DataFrame:
        own = anchors.toDF(*anchors.columns)  # columns of their own beside those of the rows
        both = own.withColumns({"y": dealt(anchor_blocks), "x": to_all(row_blocks)}).groupBy("x", "y").cogroup(pairs)
        return both.applyInArrow(lambda a, b: run(_first_of_each(a), _first_of_each(b)), schema)

    best = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id"))
    positives = search(anchors, _positives(n_positives), "anchor_id long, id long, score long")
    positives = positives.withColumn("rank", best("anchor_id")).where(F.col("rank") <= n_positives)
    positives = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    negatives = search(anchors.join(positives, "id"), _negatives(n_negatives, low, high), schema)
    negatives = negatives.withColumn("rank", best("anchor_id", "positive_id")).where(F.col("rank") <= n_negatives)
    return negatives.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
