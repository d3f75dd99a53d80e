"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass
gives the best score up to every place, which is an exact heuristic for an
A* search from the end back to the start: complete segmentations leave its
queue in the order of their score.

No piece crosses a segment (a word with the spaces before it, or a line
break), so a text's lattice is a chain of small ones. The forward pass runs
once per distinct segment and keeps its second-best score too. The n best
segmentations of a text differ from its best only in the n - 1 segments
that lose least by another choice; only these are searched.

The vocabulary names no probabilities. A piece's score is the Zipf estimate
from its rank in the vocabulary, -log(rank); the bytes of an unknown
character score as one choice below every piece. Decoding joins the pieces'
bytes and restores every text exactly.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from itertools import chain
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from grantlake.llm.batches import gather, numbered, only, steps
from grantlake.llm.pieces import SPACE, Pieces, tokenizer_file
from grantlake.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
N_BEST = 3
#: Segments whose forward pass a task remembers; the memory starts anew beyond it.
REMEMBERED = 500_000

CHANGE = "struct<at: int, drop: int, ids: array<int>>"
SCHEMA = f"doc_id long, ids array<int>, score double, others array<struct<score: double, changes: array<{CHANGE}>>>"


class Lattice(dict):
    """Segment -> its number in ``first`` (where its best ids start in ``ids``),
    ``score`` (of these) and ``loss`` (by how much the second best is lower)."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        first = min(self.pieces.ids.values())
        # A literal space mark in a text is spelled in bytes, as it would come back as a space.
        self.edges = {p.replace(SPACE, " "): (-log(i - first + 2), (i,)) for p, i in self.pieces.ids.items()}
        #: Score of each piece, and 0 for what is only the beginning of one.
        self.weights = {p[:k]: 0.0 for p in self.edges for k in range(2, len(p))} | {p: e[0] for p, e in self.edges.items()}
        self.unknown = -log(len(self.pieces.surface)) - 10
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.first, self.score, self.loss = array("i"), array("q", [0]), array("d"), array("d")

    def edge(self, part: str) -> tuple[float, tuple[int, ...]] | None:
        found = self.edges.get(part)
        if found is None and len(part) == 1:
            return self.unknown, tuple(self.pieces.byte[b] for b in part.encode())
        return found

    def forward(self, segment: str) -> tuple[list[float], list[float], list[int]]:
        """Best and second-best score up to every place, and where the best one's last piece starts."""
        weights, size = self.weights, len(segment)
        best, second, back = [0.0] + [-inf] * size, [-inf] * (size + 1), [0] * (size + 1)
        for start in range(size):
            here, below = best[start], second[start]
            for end in range(start + 1, size + 1):
                weight = weights.get(segment[start:end])
                if weight is None:  # no piece starts like this
                    if end - start > 1:
                        break
                    weight = self.unknown
                elif not weight:
                    continue
                score = here + weight
                if score > best[end]:
                    second[end] = max(best[end], below + weight)
                    best[end], back[end] = score, start
                elif score > second[end]:
                    second[end] = score
        return best, second, back

    def __missing__(self, segment: str) -> int:
        best, second, back = self.forward(segment)
        parts, end = [], len(segment)
        while end:
            parts.append(self.edge(segment[back[end] : end])[1])
            end = back[end]
        number = len(self.score)
        self.ids.extend(chain.from_iterable(reversed(parts)))
        self.first.append(len(self.ids))
        self.score.append(best[-1])
        self.loss.append(best[-1] - second[-1])
        if len(segment) <= 64:
            self[segment] = number
        return number

    def search(self, segment: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations with their scores, best first, by backward A* search.

        An entry of the queue stands for the best segmentation that ends in its
        parts, whose score is known. So no more entries are kept than
        segmentations are wanted, and each holds only its last part and a link
        to the entry it comes from.
        """
        heuristic, second, back = self.forward(segment)
        found: list[tuple[float, tuple[int, ...]]] = []
        queue: list[tuple[float, int, float, tuple | None]] = [(heuristic[-1], len(segment), 0.0, None)]
        while queue and len(found) < n:
            best, end, done, parts = queue.pop(0)
            wanted = n - len(found) - 1
            # Where no other way to the start can enter the queue, only the best is followed.
            while end and len(queue) == wanted and (not queue or done + second[end] <= queue[-1][0]):
                weight, ids = self.edge(segment[back[end] : end])
                end, done, parts = back[end], done + weight, (ids, parts)
            if not end:
                ids = []
                while parts:
                    ids.extend(parts[0])
                    parts = parts[1]
                found.append((done, tuple(ids)))
                continue
            for start in range(max(0, end - self.pieces.longest), end):
                edge = self.edge(segment[start:end])
                if edge:
                    score = done + edge[0]
                    queue.append((score + heuristic[start], start, score, (edge[1], parts)))
            queue.sort(key=lambda entry: -entry[0])
            del queue[wanted + 1 :]
        return found

    def encode(self, texts: list[str], n: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """The best segmentation of each text, and the other ``n - 1`` as changes to it.

        Returns all ids in a row, where each text's ids start, the scores, and
        the others. A change drops ``drop`` ids from place ``at`` on and puts
        ``ids`` there. An empty text has no ids and no other segmentation.
        """
        if len(self.score) > REMEMBERED:
            self.forget()
        segments = [self.pieces.segments(" " + t) if t else [] for t in texts]
        distinct, place, starts = numbered(segments)
        number = np.fromiter(map(self.__getitem__, distinct), np.int64)[place]
        first, loss = np.array(self.first), np.array(self.loss)
        ids, place = gather(np.array(self.ids), first, number)
        total = np.append(0.0, np.cumsum(np.array(self.score)[number]))
        scores = total[starts[1:]] - total[starts[:-1]]
        others: list[list[dict]] = []
        for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
            own = loss[number[a:b]]
            close = np.flatnonzero(own <= np.partition(own, n - 2)[n - 2]) if 1 < n <= b - a else np.arange((b - a) * (n > 1))
            mixes: list[tuple[float, list[dict]]] = [(0.0, [])]
            for i in sorted(close.tolist(), key=own.__getitem__)[: n - 1]:
                at, drop = int(place[a + i] - place[a]), int(place[a + i + 1] - place[a + i])
                (best, _), *rest = self.search(segments[row][i], n)
                choices = [(score - best, {"at": at, "drop": drop, "ids": list(other)}) for score, other in rest]
                more = [(low + change, [*changes, new]) for low, changes in mixes for change, new in choices]
                mixes = heapq.nlargest(n, mixes + more, key=lambda m: m[0])
            others.append([{"score": scores[row] + low, "changes": sorted(c, key=lambda x: x["at"])} for low, c in mixes if c])
        return ids, place[starts], scores, others

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; the space that encoding puts in front is taken off."""
        return b"".join(map(self.pieces.surface.__getitem__, ids)).decode()[1:]


def segment_texts(docs: DataFrame, model: bytes, n: int = N_BEST) -> DataFrame:
    """The ``n`` best segmentations of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``ids`` and ``score`` of the best, and ``others``,
    best first, each with its ``score`` and its ``changes`` to ``ids``
    (fewer than ``n - 1`` where a text has no more). A null text counts as
    empty and has no ids. Repeated rows give equal results. The job fails if
    decoding does not restore a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        ids_type = pa.list_(pa.int32())
        change = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", ids_type)])
        others_type = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
        for step in steps(batches):
            texts = pc.fill_null(step.column("text"), "").to_pylist()
            ids, starts, scores, others = lattice.encode(texts, n)
            for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
                if lattice.decode(ids[a:b].tolist()) != text:
                    raise ValueError("a text is not restored by decoding")
            yield pa.RecordBatch.from_arrays(
                [
                    step.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(scores),
                    pa.array(others, others_type),
                ],
                ["doc_id", "ids", "score", "others"],
            )

    return only(docs, "doc_id", "text").mapInArrow(run, SCHEMA)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best segmentations of every document."""
    return segment_texts(read_table(spark, data_dir, "documents"), tokenizer_file(MODEL))
