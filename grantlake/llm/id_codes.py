"""Token ids on disk as directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of those that have one, and so
on. A bitmap beside each level says which ids go on, and a directory holds
the number of set bits before every 64th place. An id's place in the next
level is then one directory entry plus one count of bits, so any token is
read without decoding others, and frequent small ids take one byte.

A file holds the ids of consecutive documents in such blocks of
``BLOCK_IDS`` ids, then the documents' ids and the number of tokens before
each. Files are written by the tasks of a range-sort by document id; a table
of the finished files, in order, is written beside them.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.batches import gather, only, shared_files, steps
from grantlake.llm.pieces import tokenizer_file
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: How byte-level tokenizers cut a text before they encode it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words encoded in one text.
JOINED = 200
BLOCK_IDS = 1 << 20
#: Parts of texts whose ids a task remembers; the memory starts anew beyond it.
REMEMBERED = 500_000


def pack(ids: np.ndarray) -> bytes:
    """One block: the number of ids, then level by level its length, chunks, bitmap and directory."""
    parts, rest = [struct.pack("<Q", len(ids))], ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(np.append(more, np.zeros(-len(more) % 64, bool)), bitorder="little")
        ranks = np.append(0, np.cumsum(np.bitwise_count(bits.view(np.uint64)), dtype=np.uint32)).astype(np.uint32)
        parts += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    return b"".join(parts)


class Block:
    """A packed block, read in place."""

    def __init__(self, data: bytes):
        self.size, at = struct.unpack_from("<Q", data)[0], 8
        self.levels = []
        while at < len(data):
            n = struct.unpack_from("<Q", data, at)[0]
            words = -(-n // 64)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, words * 8, at + 8 + n)
            ranks = np.frombuffer(data, np.uint8, (words + 1) * 4, at + 8 + n + words * 8).view(np.uint32)
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + words * 8 + (words + 1) * 4

    def token(self, place: int) -> int:
        """The id at ``place``, from one chunk of each of its levels."""
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * level
            if not bits[place // 8] >> place % 8 & 1:
                break
            word = int.from_bytes(bits[place // 64 * 8 : place // 64 * 8 + 8].tobytes(), "little")
            place = int(ranks[place // 64]) + (word & ((1 << place % 64) - 1)).bit_count()
        return value

    def tokens(self) -> np.ndarray:
        """All ids of the block."""
        value = np.zeros(self.size, np.uint32)
        places = np.arange(self.size)
        for level, (chunks, bits, _) in enumerate(self.levels):
            value[places] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            places = places[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return value


class Writer:
    """Writes one file; ``add`` takes the ids of some documents in a row."""

    def __init__(self, out):
        self.out, self.held, self.n_held, self.at = out, [], 0, 0
        self.blocks, self.documents, self.starts, self.total = [], [], [], 0

    def add(self, documents: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(documents)
        self.starts.append(starts + self.total)
        self.total += len(ids)
        self.held.append(ids)
        self.n_held += len(ids)
        while self.n_held >= BLOCK_IDS:
            self._write(BLOCK_IDS)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.held)
        data = pack(ids[:n])
        self.blocks.append(self.at)
        self.at += len(data)
        self.out.write(data)
        self.held, self.n_held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.n_held:
            self._write(self.n_held)
        documents = np.concatenate(self.documents).astype(np.int64)
        starts = np.append(np.concatenate(self.starts), self.total).astype(np.int64)
        blocks = np.array([*self.blocks, self.at], np.int64)
        self.out.write(documents.tobytes() + starts.tobytes() + blocks.tobytes() + struct.pack("<QQ", len(documents), len(blocks)))
        self.out.close()


class Reader:
    """A file of ids: ``documents``, ``starts`` (with the total behind) and any token."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        n, b = struct.unpack("<QQ", file.read_at(16, end - 16))
        tables = np.frombuffer(file.read_at(8 * (2 * n + 1 + b), end - 16 - 8 * (2 * n + 1 + b)), np.int64)
        self.documents, self.starts, self.blocks = np.split(tables, [n, 2 * n + 1])

    def block(self, i: int) -> Block:
        return Block(self.file.read_at(int(self.blocks[i + 1] - self.blocks[i]), int(self.blocks[i])))

    def token(self, place: int) -> int:
        return self.block(place // BLOCK_IDS).token(place % BLOCK_IDS)

    def texts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Start and ids of each document in order, holding one block and one document at a time."""
        held, first, block = np.zeros(0, np.uint32), 0, 0
        for a, b in zip(self.starts[:-1].tolist(), self.starts[1:].tolist(), strict=True):
            parts = [held[a - first :]]
            first, have = a, len(parts[0])
            while have < b - a:
                parts.append(self.block(block).tokens())
                block, have = block + 1, have + len(parts[-1])
            held = np.concatenate(parts) if len(parts) > 1 else parts[0]
            yield a, held[: b - a]


class Encoder(dict):
    """Part of a text -> its number in ``first``, where its ids start in ``ids``.

    A byte-level tokenizer cuts texts by ``PATTERN``, always before a single
    space, and encodes what lies between by itself. So texts are split at
    single spaces, and each distinct part is encoded once.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        import regex
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.parts = regex.compile(PATTERN).findall
        self.wide_space = re.compile(r" (?:\s|\Z|(?<=\s ))").search
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for t, i in vocabulary.items() if t.startswith("Ġ")]] = True  # how the vocabulary writes a space
        self.breaks = np.zeros(len(self.opens), bool)
        self.breaks[vocabulary["Ċ"]] = True  # and a line break
        self.single_break = re.compile(r"\n(?=\S)(?<=\S\n)").sub
        self.forget()

    def forget(self) -> None:
        """Start anew, with the end of a document as the only part."""
        self.clear()
        self[""] = 0
        self.ids, self.first = array("I", [END_ID]), array("q", [0, 1])

    def cut(self, text: str) -> list[str]:
        """The parts of ``text``: a word stands for itself with a space in front, or opens with the line break
        before it; anything else has a zero character in front, and an empty part is the document's end."""
        if any(s in text for s in self.special):  # the library cuts at these first, so the whole text is one part
            return [f"\0{text}", ""]
        if self.wide_space(text) is None and "\0" not in text:
            return f"\0{self.single_break(' \n', text)} ".split(" ") if text else [""]
        return [*(p[1:] if p[0] == " " and p[1:2].strip().strip("\0") else f"\0{p}" for p in self.parts(text)), ""]

    def _learn_words(self, words: list[str], before: str, opens: np.ndarray) -> None:
        """Encode words with ``before`` in front; only their first ids are among ``opens``."""
        if not words:
            return
        texts = [before + before.join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable([e.ids for e in found]), np.uint32)
        starts = np.flatnonzero(opens[ids])
        number, end = len(self.first) - 1, len(self.ids)
        self.update(zip(words, range(number, number + len(starts)), strict=True))
        self.ids.frombytes(ids.tobytes())
        self.first.frombytes((end + np.append(starts, len(ids))[1:]).astype(np.int64).tobytes())

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, words many to a call."""
        self._learn_words([p for p in parts if p[0] not in "\0\n"], " ", self.opens)
        self._learn_words([p for p in parts if p[0] == "\n" and p.count("\n") == 1], "", self.breaks)
        for part in parts:
            if part not in self:
                self[part] = len(self.first) - 1
                self.ids.extend(self.library.encode(part.removeprefix("\0"), add_special_tokens=False).ids)
                self.first.append(len(self.ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end id behind each, and where each text starts."""
        if len(self.first) > REMEMBERED:
            self.forget()
        parts = [self.cut(t) for t in texts]
        self._learn(list(set().union(*parts).difference(self)))
        number = np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64)
        ids, place = gather(np.array(self.ids, np.uint32), np.array(self.first), number)
        return ids, place[np.cumsum([0, *map(len, parts)])]


def write_ids(docs: DataFrame, folder: str, tokenizer: bytes) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files below ``folder``, ascending by ``doc_id``.

    Returns the files' table: ``path``, ``number`` (their order) and
    ``n_tokens``. An end id follows each document; a null text is only that.
    Rows with a null id come first, repeated rows are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        files, root = shared_files(folder)
        encoder, writer, path = Encoder(tokenizer.decode()), None, f"{root}/{uuid.uuid4().hex}.ids"
        for step in steps(batches):
            if writer is None:
                files.create_dir(root)
                writer = Writer(files.open_output_stream(path, compression=None))
            ids, starts = encoder.encode([t or "" for t in step.column("text").to_pylist()])
            documents = step.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            writer.add(documents, starts[:-1], ids)
        if writer is not None:
            writer.close()
            values = [[path], [TaskContext.get().partitionId()], [writer.total]]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["path", "number", "n_tokens"])

    table = f"{folder}/finished"
    ordered = only(docs, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "path string, number long, n_tokens long").write.parquet(table)
    return docs.sparkSession.read.parquet(table)


#: Stands for a null document id in a file.
NO_ID = -(1 << 63)


def read_ids(files_table: DataFrame, folder: str, ids: bool = True) -> DataFrame:
    """The documents of the files, one file per task: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, if asked for, ``ids``."""
    # One row per file, so one small window over them.
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    table = files_table.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = shared_files(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as file:
                    reader = Reader(file)
                    held: list[tuple] = []
                    for document, (start, found) in zip(reader.documents.tolist(), reader.texts(), strict=True):
                        crc = zlib.crc32(found.astype("<u4").tobytes())
                        held.append((None if document == NO_ID else document, row["earlier"] + start, len(found), crc, found if ids else None))
                        if len(held) == 1000:
                            yield rows(held)
                            held = []
                    if held:
                        yield rows(held)

    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]

    def rows(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    return table.repartition(max(1, files_table.count())).mapInArrow(run, schema)


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded, written as directly addressable codes and read back."""
    folder = job_dir(spark, "ids")
    written = write_ids(read_table(spark, data_dir, "documents"), folder, tokenizer_file(TOKENIZER))
    return read_ids(written, folder, ids=False).drop("ids")
