"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encoding has one property that makes prefixes cheap: a sequence
of pieces is the encoding of its text exactly if every two neighbours are
the encoding of theirs. So the last piece of a prefix is the one piece that
ends there and fits the last piece of the prefix before it, and the count is
one more than that prefix's. One pass over a text gives the counts of all its
prefixes; how many tokens a cut text has, or where to cut for a budget, is
then read off without encoding again.

No piece crosses a segment (a word with the space before it, or a line
break), so the pass runs once per distinct segment, and a text adds up its
segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from grantlake.llm.batches import numbered, only, steps
from grantlake.llm.pieces import SPACE, Pieces, tokenizer_file
from grantlake.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
#: Segments whose counts a task remembers; the memory starts anew beyond it.
REMEMBERED = 1_000_000


class Prefixes(dict):
    """Segment -> token count of each of its prefixes, the whole segment last."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        self.known = {p.replace(SPACE, " "): i for p, i in self.pieces.ids.items()}
        #: For each piece: itself under the empty text, and for other pieces whether they fit behind it, as far as seen.
        self.fits: dict[str, dict] = {p: {"": p} for p in self.known}

    def pair_fits(self, before: dict, right: str) -> bool:
        """Whether a piece (given by what fits behind it) and ``right`` are the encoding of their joined text."""
        left = before[""]
        # The line break keeps the space that the library puts in front of a text away from the pair.
        found = self.pieces.library.encode("\n" + left + right)[2:]
        before[right] = found == [self.known[left], self.known[right]]
        return before[right]

    def __missing__(self, segment: str) -> tuple[int, ...]:
        fits, longest, size = self.fits, self.pieces.longest, len(segment)
        counts, last = [0] * (size + 1), [None] * (size + 1)  # last: what fits behind the last piece, None if anything does
        for end in range(1, size + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                piece = segment[start:end]
                behind = fits.get(piece)
                if behind is not None:
                    before = last[start]
                    if before is None:
                        break
                    ok = before.get(piece)
                    if ok is None:
                        ok = self.pair_fits(before, piece)
                    if ok:
                        break
                elif start == end - 1:
                    break
            # An unknown character stands alone, in bytes.
            counts[end] = counts[start] + (1 if behind is not None else len(piece.encode()))
            last[end] = behind
        value = tuple(counts[1:])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(segment) <= 64:
            self[segment] = value
        return value


def cut_to(counts: np.ndarray, budget: int) -> int:
    """Length of the longest prefix with at most ``budget`` tokens, given the counts of all prefixes."""
    return int(np.flatnonzero(np.append(0, counts) <= budget)[-1])


def text_counts(prefixes: Prefixes, text: str) -> np.ndarray:
    """Token count of every prefix of ``text``, from one character to the whole."""
    if not text:
        return np.zeros(0, np.int64)
    segments = [prefixes[s] for s in prefixes.pieces.segments(" " + text)]
    before = np.cumsum([0, *(c[-1] for c in segments[:-1])])
    return (np.repeat(before, [len(c) for c in segments]) + np.fromiter((n for c in segments for n in c), np.int64))[1:]


def count_tokens(docs: DataFrame, model: bytes, limit: int = LIMIT) -> DataFrame:
    """Tokens of every whole text, and where it would be cut for ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (as the model's own
    library counts them, without special tokens), ``over_limit`` and
    ``n_chars_within`` (characters of the longest prefix with at most
    ``limit`` tokens). A null text counts as empty. Repeated rows agree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = Prefixes(model)
        segments = prefixes.pieces.segments
        for step in steps(batches):
            texts = [t or "" for t in step.column("text").to_pylist()]
            n_bytes = [len(t.encode()) for t in texts]
            texts = [t.replace(SPACE, " ") for t in texts]  # as the library reads it
            distinct, place, starts = numbered([segments(" " + t) if t else [] for t in texts])
            counts = np.fromiter((prefixes[s][-1] for s in distinct), np.int64)[place]
            totals = np.diff(np.append(0, np.cumsum(counts))[starts]).tolist()
            within = [len(t) if n <= limit else cut_to(text_counts(prefixes, t), limit) for t, n in zip(texts, totals, strict=True)]
            rows = zip(n_bytes, totals, [n > limit for n in totals], within, strict=True)
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_tokens", "over_limit", "n_chars_within"])

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, n_chars_within long"
    return only(docs, "doc_id", "text").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(MODEL))
