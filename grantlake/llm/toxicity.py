"""Toxicity of texts by a bidirectional gated recurrent network.

Each word enters the network with what its letters and the word itself say:
how much more often toxic than clean training texts hold that word, and the
letter runs inside it. Letter runs carry over to inflections that were never
seen. Two recurrent passes read a window of words from either end, attention
weighs the places, and a logistic unit scores the window. All overlapping
windows of a text are scored; a text is as toxic as its most toxic window,
corrected for how many it has.

Labels are known per text only. Training therefore takes each text's
currently worst window, toxic or clean, and repeats that choice as the
network improves. What the words say is taken from the other half of the
training texts, so that no text vouches for its own words.

The model is fitted on at most ``SAMPLE`` texts of each label, picked by a
hash of their id. Of a text above ``LONGEST`` characters it reads ``PIECES``
pieces at even distances, which have that length together. Whole texts are
scored, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.batches import LETTERS, Words, hash_words, held_out, mix, only, steps, utf8_bytes
from grantlake.sources.tables import read_table

SAMPLE = 1500
LONGEST = 20_000
PIECES = 10
WINDOW = 32
STRIDE = 16
HIDDEN = 8
RUNS = (3, 4, 5)
SLOTS = 1 << 18
FEATURES = 2 + 2 * len(RUNS)
#: Windows that each round of training looks at, at least.
LEAST_EXAMPLES = 6000
#: Windows per step of the recurrent network.
BATCH = 4096


class Model(NamedTuple):
    evidence: np.ndarray
    weights: dict[str, np.ndarray]
    scale: np.ndarray


class Text(NamedTuple):
    """Words of several texts: ``slots`` of each distinct word and its letter runs, and which word stands where."""

    slots: np.ndarray
    word_of: np.ndarray
    order: np.ndarray
    first: np.ndarray


def read_words(texts: pa.Array) -> Text:
    """Distinct words of ``texts`` with a slot for the word and for each of its letter runs.

    ``slots`` holds all slots in a row, kind by kind (0 for the word, then one
    kind for each length in ``RUNS``), ``word_of`` the kind and distinct word
    of each as ``kind * n_words + word``.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    words: Words = hash_words(lower, LETTERS)
    data, _ = utf8_bytes(lower)
    distinct, at, order = np.unique(words.hash, return_index=True, return_inverse=True)
    start, size = words.start[at], words.end[at] - words.start[at]
    word = np.repeat(np.arange(len(distinct)), size)
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    byte = np.append(data[np.repeat(start, size) + place], np.zeros(max(RUNS), np.uint8)).astype(np.uint64)
    slots, word_of = [distinct], [np.arange(len(distinct))]
    for kind, length in enumerate(RUNS, 1):
        fits = place + length <= size[word]
        code = (place == 0).astype(np.uint64) + np.uint64(2 * length)  # the run that opens a word is a kind of its own
        for k in range(length):
            code = code * np.uint64(0x100000001B3) + byte[k : k + len(word)]
        slots.append(mix(code[fits]))
        word_of.append(word[fits] + kind * len(distinct))
    return Text((np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(word_of), order, words.first)


def word_features(text: Text, evidence: np.ndarray) -> np.ndarray:
    """One row per distinct word: evidence of the word, the strongest and the mean of its runs by length, and 1."""
    n = int(text.order.max()) + 1 if len(text.order) else 0
    kinds = 1 + len(RUNS)
    value = evidence[text.slots]
    count = np.bincount(text.word_of, minlength=kinds * n)
    mean = np.bincount(text.word_of, value, minlength=kinds * n) / np.maximum(count, 1)
    most = np.zeros(kinds * n)
    filled = np.flatnonzero(count)
    if len(filled):
        most[filled] = np.maximum.reduceat(value, np.cumsum(count[filled]) - count[filled])
    rows = [most[:n], *most[n:].reshape(-1, n), *mean[n:].reshape(-1, n), np.ones(n)]
    return np.stack(rows, axis=1).astype(np.float32)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of all windows (-1 behind a text's end), and where each text's windows start.

    A text without words has no window, one shorter than a window has one.
    """
    size = np.diff(first)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    starts = np.append(0, np.cumsum(count))
    text = np.repeat(np.arange(len(size)), count)
    begin = first[text] + (np.arange(starts[-1]) - starts[text]) * STRIDE
    places = (begin[:, None] + np.arange(WINDOW)).astype(np.int32)
    places[places >= first[text + 1][:, None]] = -1
    return places, starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    shapes = {"inputs": (2, FEATURES, 3 * HIDDEN), "state": (2, HIDDEN, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    return {k: (draw.normal(size=s) / np.sqrt(max(s[-2:-1] or (4,)))).astype(np.float32) for k, s in shapes.items()}


def forward(weights: dict[str, np.ndarray], given: np.ndarray, real: np.ndarray, keep: bool = False):
    """Scores (log odds) of windows.

    ``given`` is (2, words, windows, 3 * HIDDEN): what each word adds to the
    gates of the two passes, the second pass in reverse order. ``real`` is
    (words, windows) and false behind a text's end.
    """
    _, length, n, _ = given.shape
    state = np.zeros((2, n, HIDDEN), np.float32)
    states, steps_kept = np.empty((2, length, n, HIDDEN), np.float32), []
    for t in range(length):
        fed = state @ weights["state"]
        gates = _sigmoid(given[:, t, :, : 2 * HIDDEN] + fed[..., : 2 * HIDDEN])
        reset, update = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(given[:, t, :, 2 * HIDDEN :] + reset * fed[..., 2 * HIDDEN :])
        if keep:
            steps_kept.append((state, fed[..., 2 * HIDDEN :], reset, update, new))
        state = new + update * (state - new)
        states[:, t] = state
    both = np.concatenate([states[0], states[1, ::-1]], axis=-1)
    focus = np.where(real, both @ weights["attend"], -1e9)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", focus, both)
    score = pooled @ weights["out"] + weights["bias"][0]
    return (score, (steps_kept, both, focus, pooled)) if keep else score


def gradients(weights: dict[str, np.ndarray], features: np.ndarray, real: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss; ``features`` is (words, windows, FEATURES)."""
    both_ways = np.stack([features, features[::-1]])
    score, (kept, both, focus, pooled) = forward(weights, both_ways @ weights["inputs"][:, None], real, keep=True)
    d_score = (_sigmoid(score) - label) / len(label)
    d_pooled = d_score[:, None] * weights["out"]
    d_focus = np.einsum("nh,tnh->tn", d_pooled, both)
    d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
    d_both = focus[..., None] * d_pooled + d_focus[..., None] * weights["attend"]
    out = {
        "out": pooled.T @ d_score,
        "bias": d_score.sum(keepdims=True),
        "attend": np.einsum("tn,tnh->h", d_focus, both),
        "inputs": np.zeros_like(weights["inputs"]),
        "state": np.zeros_like(weights["state"]),
    }
    d_states = np.stack([d_both[..., :HIDDEN], d_both[::-1, :, HIDDEN:]])
    d_state = np.zeros_like(d_states[:, 0])
    for t in reversed(range(len(features))):
        state, fed_new, reset, update, new = kept[t]
        d_state = d_state + d_states[:, t]
        d_new = d_state * (1 - update) * (1 - new * new)
        d_update = d_state * (state - new) * update * (1 - update)
        d_reset = d_new * fed_new * reset * (1 - reset)
        d_given = np.concatenate([d_reset, d_update, d_new], axis=-1)
        d_fed = np.concatenate([d_reset, d_update, d_new * reset], axis=-1)
        out["inputs"] += both_ways[:, t].transpose(0, 2, 1) @ d_given
        out["state"] += state.transpose(0, 2, 1) @ d_fed
        d_state = d_state * update + d_fed @ weights["state"].transpose(0, 2, 1)
    return out


def score_windows(weights: dict[str, np.ndarray], by_word: np.ndarray, order: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log odds of each window; ``by_word`` has the features of distinct words."""
    if not len(places):
        return np.zeros(0, np.float32)
    # A last row of zeros stands behind the texts' ends.
    fed = np.concatenate([by_word @ weights["inputs"], np.zeros((2, 1, 3 * HIDDEN), np.float32)], axis=1)
    order = np.append(order, len(by_word))
    found = []
    for at in range(0, len(places), BATCH):
        part = places[at : at + BATCH].T
        word = order[part]
        found.append(forward(weights, np.stack([fed[0][word], fed[1][word[::-1]]]), part >= 0))
    return np.concatenate(found)


def evidence_from(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log odds of each slot between toxic and clean texts.

    ``seen`` (2, slots) is how many clean and toxic texts hold a slot,
    ``texts`` how many of either there are.
    """
    share = np.maximum(texts / max(1, texts.sum()), 1e-9)[:, None]
    # As if every slot had been in two more texts, labelled like all.
    odds = np.log((seen + 2 * share) / share)
    return (odds[1] - odds[0]).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, prior: float, rounds: int = 12, seed: int = 0) -> Model | None:
    """A model from labelled texts; ``prior`` is the share of toxic ones where it will be used.

    None if the texts with words don't have both labels.
    """
    worded = np.array([len(read_words(pa.array([text])).order) > 0 for text in texts], bool)
    if len(np.unique(toxic[worded])) < 2:
        return None
    half = np.zeros(len(texts), np.int64)
    for label in (0, 1):  # each half has its share of either label
        half[toxic == label] = np.arange(np.sum(toxic == label)) % 2
    seen, count = np.zeros((2, 2, SLOTS), np.int32), np.zeros((2, 2), np.int64)
    for text, k, label in zip(texts, half, toxic, strict=True):
        seen[k, label][np.unique(read_words(pa.array([text])).slots)] += 1
        count[k, label] += 1
    other = [evidence_from(seen[1 - k], count[1 - k]) for k in (0, 1)]
    by_word, orders = [], []
    for text, k in zip(texts, half, strict=True):
        read = read_words(pa.array([text]))
        by_word.append(word_features(read, other[k]))
        orders.append(read.order.astype(np.int32))
    # All texts in a row, so that one call scores all windows.
    words = np.cumsum([0, *map(len, by_word)])
    order = np.concatenate([o + w for o, w in zip(orders, words[:-1], strict=True)])
    first = np.cumsum([0, *map(len, orders)])
    places, starts = windows(first)
    features = np.concatenate([*by_word, np.zeros((1, FEATURES), np.float32)])
    has = np.flatnonzero(np.diff(starts))
    draw = np.random.default_rng(seed)
    weights, fast = new_weights(seed), 0
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    # At first, a text's worst window is the one with the most evidence.
    strongest = np.append(features[:, 1 : 1 + len(RUNS)].max(axis=1)[order], 0.0)
    score = strongest[places].max(axis=1)
    for _ in range(rounds):
        worst = np.array([starts[i] + np.argmax(score[starts[i] : starts[i + 1]]) for i in has])
        chance = starts[has] + (draw.random(len(has)) * np.diff(starts)[has]).astype(np.int64)
        chosen = np.concatenate([worst, chance[toxic[has] == 0]])
        label = np.concatenate([toxic[has], np.zeros(int(np.sum(toxic[has] == 0)))]).astype(np.float32)
        # Few texts are gone over several times, so that each round takes enough steps.
        turns = np.concatenate([draw.permutation(len(chosen)) for _ in range(1 + LEAST_EXAMPLES // len(chosen))])
        for part in np.array_split(turns, max(1, len(turns) // 128)):
            here = places[chosen[part]].T
            found = gradients(weights, features[np.append(order, len(features) - 1)[here]], here >= 0, label[part])
            fast += 1
            for k, g in found.items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.01 * np.sqrt(1 - 0.99**fast) / (1 - 0.9**fast)
                weights[k] = (weights[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        score = score_windows(weights, features[:-1], order, places)
    top = np.array([score[starts[i] : starts[i + 1]].max() for i in has])
    given = text_features(top, np.diff(starts)[has])
    weight = np.where(toxic[has] == 1, prior / max(np.mean(toxic), 1e-9), (1 - prior) / max(1 - np.mean(toxic), 1e-9))
    scale = np.zeros(given.shape[1])
    for _ in range(50):  # Newton's method, slightly regularised
        p = _sigmoid(given @ scale)
        slope = given.T @ (weight * (p - toxic[has])) + 0.1 * scale
        scale -= np.linalg.solve((given * (weight * p * (1 - p))[:, None]).T @ given + 0.1 * np.eye(len(scale)), slope)
    return Model(evidence_from(seen.sum(axis=0), count.sum(axis=0)), weights, scale)


def text_features(top: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    return np.stack([np.clip(top, -8, 8), np.log(n_windows), np.ones(len(top))], axis=1)


def in_pieces(text: Column) -> Column:
    """``text``, or its pieces if it is longer than ``LONGEST``."""
    size, piece = F.char_length(text), LONGEST // PIECES
    start = lambda i: (F.lit(1) + i * (size - piece) / (PIECES - 1)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substr(text, start(i), F.lit(piece)))
    return F.when(size <= LONGEST, text).otherwise(F.array_join(pieces, " "))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A model from ``labelled`` (``doc_id``, ``text``, ``toxic``); None if texts with words have only one label."""
    rows = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(2.0**63)
    rows = rows.select("doc_id", in_pieces(F.col("text")).alias("text"), "toxic")
    picked = [
        rows.where((F.col("toxic") == label) & (place < 1.2 * sample / n)).orderBy(F.xxhash64("doc_id")).limit(sample)
        for label, n in sorted(counts.items())
    ]
    found = picked[0].union(picked[1]).toPandas().sort_values("doc_id", ignore_index=True)
    return train(list(found["text"]), found["toxic"].to_numpy(np.int64), counts[1] / sum(counts.values()))


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``n_windows`` of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text
    without words (null, empty, digits only) scores 0, as does every text if
    there is no model. Repeated rows agree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches):
            score = np.zeros(step.num_rows)
            text = read_words(step.column("text"))
            places, starts = windows(text.first)
            has = np.flatnonzero(np.diff(starts))
            if model is not None and len(has):
                found = score_windows(model.weights, word_features(text, model.evidence), text.order, places)
                top = np.maximum.reduceat(found, starts[has])
                score[has] = _sigmoid(text_features(top, np.diff(starts)[has]) @ model.scale)
            columns = [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(np.diff(starts))]
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), *columns], ["doc_id", "score", "predicted", "n_windows"])

    return only(docs, "doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int, n_windows long")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit(docs.select("doc_id", "text").where(~held_out()).join(labels, "doc_id"))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "n_windows")
