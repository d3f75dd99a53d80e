"""Language identification by nearest centroid.

A text is a vector of hashed letter pairs and triples, weighted by log term
frequency and inverse document frequency and scaled to length one. Each
language has several centroids, found by spherical k-means over its training
texts, so that a language need not be one compact cloud. The nearest
centroid by cosine names the language; a text whose best cosine lies under
that language's own limit is far from all that was learned and is rejected.

The model is fitted on a bounded sample: at most ``SAMPLE`` labelled texts
of each language, picked by a hash of their id. Whole texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantlake.llm.batches import LETTERS, held_out, steps, utf8_bytes
from grantlake.sources.tables import read_table

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE = 500
#: A text is rejected at less than this share of the cosine that nearly all training texts of the language reach.
REJECT_BELOW = 0.5
#: The cosine of a text with fewer distinct terms is lower by nature, and so is its limit.
ENOUGH_TERMS = 400


class Model(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """Hashed letter pairs and triples of each text; other characters count as one space each."""
    data, offsets = utf8_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    letters = np.where(LETTERS[data], data, 0x20).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.zeros(len(texts) * DIMENSIONS, np.float32)
    shift = np.uint32(32 - (DIMENSIONS - 1).bit_length())
    for width in (2, 3):
        n = len(letters) - width + 1
        if n <= 0:
            continue
        code = np.zeros(n, np.uint32)
        for k in range(width):
            code = code * np.uint32(257) + letters[k : k + n]
        slot = ((code * np.uint32(2654435761)) >> shift).astype(np.int64)
        inside = row[:n] == row[width - 1 :]
        counts += np.bincount((row[:n] * DIMENSIONS + slot)[inside], minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one; a row without terms stays zero."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _cluster(points: np.ndarray, k: int, seed: int = 0, rounds: int = 20) -> np.ndarray:
    """Centroids of length one by spherical k-means, seeded far apart."""
    chosen = [int(np.random.default_rng(seed).integers(len(points)))]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(np.argmin((points @ points[chosen].T).max(axis=1))))
    centroids = points[chosen]
    for _ in range(rounds):
        nearest = np.argmax(points @ centroids.T, axis=1)
        centroids = np.stack([points[nearest == j].sum(axis=0) if (nearest == j).any() else centroids[j] for j in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows with a null language or text teach nothing. At most ``sample``
    texts of each language are used; their term counts, not their texts,
    come to the driver.
    """
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # a row for each language
    share = F.coalesce(*[F.when(F.col("lang") == lang, 2.0 * sample / n) for lang, n in counts.items()], F.lit(0.0))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(2.0**63)
    picked = rows.where(place < share)  # about twice the sample of each language
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = picked.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            found = [row.astype(np.float16).tobytes() for row in np.log1p(term_counts(step.column("text")))]
            yield pa.RecordBatch.from_arrays([step.column("lang"), pa.array(found, pa.binary())], ["lang", "terms"])

    picked = picked.join(ids.select("doc_id"), "doc_id", "left_semi").select("lang", "text", "doc_id")
    found = picked.orderBy("doc_id").mapInArrow(count, "lang string, terms binary").toPandas()
    if found.empty:
        return Model(np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(0))
    counts = np.expm1(np.stack([np.frombuffer(x, np.float16) for x in found["terms"]]).astype(np.float32))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    points, languages, centroids, limits = vectors(counts, idf), [], [], []
    for lang in sorted(set(found["lang"])):
        own = points[(found["lang"] == lang).to_numpy()]
        mine = _cluster(own, CENTROIDS)
        limit = REJECT_BELOW * np.quantile((own @ mine.T).max(axis=1), 0.05)
        languages += [lang] * len(mine)
        limits += [limit] * len(mine)
        centroids.append(mine)
    return Model(idf, np.concatenate(centroids).astype(np.float32), languages, np.array(limits))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted``.

    ``docs`` needs ``text``; its columns stay, but those that have one of the
    new names are replaced. A null text or one without any letter is ``und``
    with score 0 and not accepted. With an empty model every text is ``und``.
    Equal cosines go to the language that sorts first.
    """
    new = "lang_pred string, score double, accepted boolean"
    taken = {"lang_pred", "score", "accepted"}
    own = [i for i, c in enumerate(docs.columns) if c.lower() not in taken]
    schema = StructType([docs.schema[i] for i in own] + StructType.fromDDL(new).fields)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        limits = np.append(model.limits, 2.0)
        for step in steps(batches, text):
            texts = step.column(text)
            seen = term_counts(texts)
            like = vectors(seen, model.idf) @ model.centroids.T
            short = np.minimum(1.0, np.sqrt((seen > 0).sum(axis=1) / ENOUGH_TERMS))
            has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            like = np.column_stack([like, np.full(len(texts), -1.0)])
            best = np.where(has_letter, np.argmax(like, axis=1), len(names) - 1)
            score = np.clip(like[np.arange(len(texts)), best], 0.0, 1.0).astype(np.float64)
            found = [pa.array(names[best], pa.string()), pa.array(score), pa.array(has_letter & (score >= limits[best] * short))]
            yield pa.RecordBatch.from_arrays([*(step.column(i) for i in own), *found], schema.names)

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
