"""Dataset manifest, hard negatives and benchmark overlap against brute-force versions on small rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import manifest, negatives, overlap


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, at):
    found = ""
    for level in tree[:-1]:
        found += level[at ^ 1] if at ^ 1 < len(level) else ""
        at //= 2
    return found


ROWS = "id long, group string, digest string, replacement string"


@pytest.mark.parametrize("depth", [2, 12])
def test_folded_roots_equal_rebuilt_trees(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "LEVELS", depth)
    monkeypatch.setattr(manifest, "BLOCK", 2**depth)
    sizes = {None: 1, "": 2, "de": 37, "en": 16, "zh": 5}
    rows = [(i * 3, g, sha(f"{g}{i}"), sha(f"{g}{i}" + "x" * (i % 4 == 1))) for g, n in sizes.items() for i in range(n)]
    got = {(r["leaf"]): r for r in manifest.fold_rows(spark.createDataFrame(rows[::-1], ROWS)).collect()}
    trees = {g: levels([r[2] for r in rows if r[1] == g]) for g in sizes}
    top = levels([t[-1][0] for t in trees.values()])
    assert len(got) == len(rows)
    for number, (g, tree) in enumerate(trees.items()):
        for i, (_, _, leaf, replacement) in enumerate(r for r in rows if r[1] == g):
            changed = levels([*tree[0][:i], replacement, *tree[0][i + 1 :]])[-1][0]
            root = levels([*top[0][:number], changed, *top[0][number + 1 :]])[-1][0]
            want = tree[-1][0], top[-1][0], sha(siblings(tree, i) + siblings(top, number)), root
            assert tuple(got[leaf][c] for c in ("subroot", "root", "proof_sha256", "folded_root")) == want


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark):
    one = manifest.fold_rows(spark.createDataFrame([(None, None, sha("a"), sha("b"))], ROWS)).first()
    assert (one["root"], one["subroot"], one["folded_root"], one["proof_sha256"]) == (sha("a"), sha("a"), sha("b"), sha(""))
    assert manifest.fold_rows(spark.createDataFrame([], ROWS)).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "é"), (None, None)], "a string, b string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("2:é-"), sha("0:2:é"), sha("--")]


def all_negatives(rows, every):
    """Every anchor scored against every row."""
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    vectors = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 256).astype(np.int64)
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found |= {(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(fits[:3])}
    return found


VECTORS = "vec_id long, embedding array<float>, label int"


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 1500)
    monkeypatch.setattr(negatives, "ANCHORS", 300)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 8))
    vectors = centres[draw.integers(0, 9, 700)] + draw.normal(size=(700, 8)) * draw.choice([0.05, 1], (700, 1))
    vectors[20:60] = vectors[20]  # equal vectors tie
    vectors[100:110] = 0
    rows = [(i, [float(x) for x in v], int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5050, [1.0] * 8, None), (5100, [float("nan")] * 8, 1), (5150, [None] * 8, 1), (5200, [], 1)]
    table = spark.createDataFrame(rows + odd + rows[:3], VECTORS).withColumn("VEC_id2", F.lit(1))
    got = [tuple(r) for r in negatives.hard_negatives(table).collect()]
    assert len(got) == len(set(got)) and set(got) == all_negatives(rows, 50)
    assert negatives.hard_negatives(table.limit(0)).count() == 0


def test_windows_leave_out_rows_far_from_a_direction():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(4, 32)) * 300
    rows = np.floor(np.repeat(centres, 500, axis=0) + draw.normal(size=(2000, 32)) * 10)
    found = negatives.directions(rows[::7], 4)
    stored = negatives.angles(rows, found)
    block = negatives.Block(np.arange(2000), np.zeros(2000), rows, stored)
    direction = int(stored[0].argmin())
    score = rows @ rows[0]
    low, high = np.quantile(score[:500], [0.0, 1.0])
    norm = np.linalg.norm(rows[:1], axis=1)
    seen = block.window(direction, stored[:1, direction], norm, np.array([low]), np.array([high]))
    assert set(np.flatnonzero((score >= low) & (score <= high))) <= set(seen) and len(seen) < 1000


WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def marked(docs, items):
    """Every window of every item tried at every word."""
    found = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(item_id)
        found.append((doc_id, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(found, key=str)


def test_overlap_equals_trying_every_window(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PART", 3)
    draw = np.random.default_rng(5)
    # Words made up for this test; few of them, so that parts of passages recur everywhere.
    some = lambda n: " ".join(draw.choice(["Ab", "ba", "ça", "d1", "e"], n))
    items = [(i, some(int(n))) for i, n in enumerate([30, 12, 10, 9, 4, 2, 1, 0, 15])] + [(None, some(11)), (10, None), (1, some(12)), (12, "ünique")]
    long = items[0][1].split()
    docs = [(i, some(int(draw.integers(0, 80)))) for i in range(40)]
    docs += [(100 + i, f"x, {' - '.join(long[i : i + 9 + i % 4])}! y") for i in range(12)] + [(200, None), (201, ""), (201, ""), (202, items[1][1].upper())]
    docs += [(300 + i, f"{i} {items[8][1]}") for i in range(20)]  # one passage in many documents
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string").withColumn("n_words", F.lit("other"))
    got = overlap.benchmark_overlap(frame(docs, "doc_id"), frame(items, "item_id")).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted((tuple(r) for r in got), key=str) == marked(docs, items)
    assert overlap.benchmark_overlap(frame(docs[:3], "doc_id"), frame(items, "item_id").limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert overlap.benchmark_overlap(frame(docs, "doc_id").limit(0), frame(items, "item_id")).count() == 0
