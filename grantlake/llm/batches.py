"""Whole texts in Arrow batches, cut into words and hashed with numpy.

Helpers for functions that run in ``mapInArrow``. Batches are re-cut so that
one step holds a bounded number of text bytes (a single longer text is a
step of its own), and words are found and hashed on the UTF-8 bytes of a
whole step at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP_BYTES = 2_000_000
MULTIPLIER = 0x9E3779B97F4A7C15


def steps(batches: Iterator[pa.RecordBatch], column: str | int = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in batches of about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size.astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0])), offsets - offsets[0]


class Words(NamedTuple):
    """Words of several texts; those of text i are ``first[i]:first[i + 1]``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _not_space() -> np.ndarray:
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def _letters() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True
    return table


NOT_SPACE = _not_space()
LETTERS = _letters()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def byte_codes(fold_case: bool = True) -> np.ndarray:
    """A random 64-bit number for each byte value, the same for A-Z as for a-z if ``fold_case``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def hash_words(texts: pa.Array, in_word: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Words:
    """Runs of bytes for which ``in_word`` holds, with a 64-bit hash of each.

    Equal words have equal hashes in every batch. A word's hash is a
    polynomial of its bytes, taken from one running sum over the whole step.
    """
    data, offsets = utf8_bytes(texts)
    inside = in_word[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[offsets] = False  # words end with their text
    start = np.flatnonzero(inside & ~before[:-1])
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    factor = np.full(len(data) + 1, MULTIPLIER, np.uint64)
    factor[0] = 1
    power = np.multiply.accumulate(factor)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(fold_case)[data] * power[:-1], out=total[1:])
    # Aligned to the word's end, so that its place in the step does not matter.
    factor[1:] = pow(MULTIPLIER, -1, 1 << 64)
    back = np.multiply.accumulate(factor)
    return Words(mix((total[end] - total[start]) * back[start]), start, end, np.searchsorted(start, offsets))


def numbered(texts_parts: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct parts of some texts, the place in them of every part in a row, and where each text's parts start."""
    found = pa.array(list(chain.from_iterable(texts_parts)), pa.large_string()).dictionary_encode()
    return found.dictionary.to_pylist(), found.indices.to_numpy(), np.cumsum([0, *map(len, texts_parts)])


def gather(flat: np.ndarray, first: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ``number`` of a table of lists, in a row, and where each starts.

    List i of the table is ``flat[first[i]:first[i + 1]]``.
    """
    size = np.diff(first)[number]
    place = np.append(0, np.cumsum(size))
    return flat[np.arange(place[-1]) + np.repeat(first[number] - place[:-1], size)], place


def shared_files(uri: str):
    """A file system and a path in it for a folder or file that all executors reach."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def held_out(doc_id: str = "doc_id", parts: int = 5):
    """True for the one in ``parts`` of the ids that no model may learn labels from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def only(df: DataFrame, *names: str) -> DataFrame:
    """The named columns, also where another column's name differs from one only in case."""
    return df.toDF(*[c if c in names else f"_{i}" for i, c in enumerate(df.columns)]).select(*names)
