"""Name similarity: the most similar entry of a catalogue, and all similar pairs.

``most_alike`` gives each query its best catalogue entry. It compares every
query with the catalogue, block by block, for catalogues that are lookups.

``similar_names`` is an exact set-similarity join on character 3-gram
sets: every pair whose Jaccard similarity reaches ``threshold`` is found,
and no other pair is ever formed. It uses prefix filtering: grams are
ordered globally from rarest to most common, and each name keeps only the
first ``|g| - ceil(threshold * |g|) + 1`` of its grams; two names whose
Jaccard similarity reaches the threshold always share one of those prefix
grams. The candidate join therefore runs on rare grams, so a gram shared
by most names (a hot key) never fans out. Candidates are verified with
the exact Jaccard value and scored with an edit-distance ratio.

``hashed_ngram_vectors`` is the offline text encoder: character 3-grams
hashed into a fixed number of buckets and L2-normalised, built per Arrow
batch with numpy. ``encode_with`` runs a caller-supplied sentence
model instead, inside an Arrow-batched iterator UDF that loads the model
once per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


GRAM = 3
VECTOR_DIM = 512
# Rows of either side that one task compares at a time.
BLOCK_ROWS = 500

# Spelling variants folded before names are compared: (regex, replacement),
# applied in order to the lower-cased name.
NAME_FOLDS = [
    (r"-\s*main campus$", ""),
    (r"\buniv\b\.?", "university"),
    (r"\binst\b\.?", "institute"),
    (r"\btech\b\.?", "technology"),
    (r"&", " and "),
    (r"^the board of trustees of\s+", ""),
    (r"^the\s+", ""),
    (r"[^\p{L}\p{N} ]", " "),
    (r"\s+", " "),
]


def match_key(name: Column) -> Column:
    """Name folded for comparison: lower case, common abbreviations spelled
    out, punctuation dropped, spaces squashed and trimmed."""
    out = F.lower(name)
    for pattern, repl in NAME_FOLDS:
        out = F.regexp_replace(out, f"(?U){pattern}", repl)
    return F.trim(out)


def grams(key: Column, n: int = GRAM) -> Column:
    """Distinct character n-grams of ``key`` padded with one space each side."""
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    count = F.greatest(F.length(padded) - F.lit(n - 1), F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), count), lambda i: F.substring(padded, i, n)))


def name_sets(names: DataFrame) -> DataFrame:
    """``(id, value)``: the hashed 3-grams of each folded name; null for one without letters or digits."""
    key = match_key(F.col("name"))
    return names.select("id", F.when(key != "", F.transform(grams(key), lambda g: F.xxhash64(g))).alias("value"))


def _prefixed(names: DataFrame, order: DataFrame, threshold: float) -> DataFrame:
    """(id, gram) for the prefix grams of each name under the global order."""
    exploded = names.select("id", F.explode("grams").alias("gram"))
    ranked = exploded.join(order, "gram")
    per = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("_g"))
    size = F.size("_g")
    prefix = size - F.ceil(F.lit(threshold) * size) + 1
    return per.select("id", F.explode(F.slice("_g", 1, prefix)).alias("_p")).select("id", F.col("_p.gram").alias("gram"))


def similar_names(left: DataFrame, right: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All (left id, right id) pairs whose folded names have 3-gram Jaccard
    similarity of at least ``threshold``, with ``jaccard`` and ``score``
    (0-100: best of plain and word-sorted edit-distance ratios).

    ``left`` and ``right`` have columns ``id`` and ``name``; ids must be
    unique per side. Nothing is capped: the threshold alone defines the result.
    """
    def prep(df: DataFrame) -> DataFrame:
        keyed = df.select("id", match_key(F.col("name")).alias("key")).where(F.col("key") != "")
        return keyed.withColumn("grams", grams(F.col("key")))

    lft, rgt = prep(left), prep(right)
    both = lft.select("id", "grams").withColumn("_side", F.lit(0)).unionByName(
        rgt.select("id", "grams").withColumn("_side", F.lit(1))
    )
    freq = both.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("_n"))
    # The gram vocabulary grows with the names, so adaptive execution picks
    # the join strategy from its size at run time.
    order = freq.select("gram", F.struct("_n", "gram").alias("rank"))
    lp = _prefixed(lft, order, threshold).withColumnRenamed("id", "lid")
    rp = _prefixed(rgt, order, threshold).withColumnRenamed("id", "rid")
    pairs = lp.join(rp, "gram").select("lid", "rid").distinct()
    pairs = pairs.join(lft.select(F.col("id").alias("lid"), F.col("key").alias("lkey"), F.col("grams").alias("lg")), "lid")
    pairs = pairs.join(rgt.select(F.col("id").alias("rid"), F.col("key").alias("rkey"), F.col("grams").alias("rg")), "rid")
    inter = F.size(F.array_intersect("lg", "rg"))
    union = F.size("lg") + F.size("rg") - inter
    pairs = pairs.withColumn("jaccard", inter / union).where(F.col("jaccard") >= F.lit(threshold))
    return pairs.select("lid", "rid", "jaccard", edit_score("lkey", "rkey").alias("score"))


def _ratio(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(100.0)).otherwise(
        F.round((1 - F.levenshtein(a, b) / longest) * 100, 2)
    )


def _sorted_words(c: Column) -> Column:
    return F.array_join(F.array_sort(F.split(c, " ")), " ")


def edit_score(a: str, b: str) -> Column:
    """0-100 similarity: the better of the plain and word-sorted edit ratios."""
    ca, cb = F.col(a), F.col(b)
    return F.greatest(_ratio(ca, cb), _ratio(_sorted_words(ca), _sorted_words(cb)))


def best_match(pairs: DataFrame) -> DataFrame:
    """Per left id, the right id with the highest score, then Jaccard, then
    the smallest right id (one grouped aggregation)."""
    best = pairs.groupBy("lid").agg(
        F.min(F.struct((-F.col("score")).alias("s"), (-F.col("jaccard")).alias("j"), F.col("rid"))).alias("_b")
    )
    return best.select(
        "lid", F.col("_b.rid").alias("rid"), (-F.col("_b.s")).alias("score"), (-F.col("_b.j")).alias("jaccard")
    )


def _hashed_counts(keys: pd.Series, dim: int) -> pd.Series:
    """L2-normalised hashed 3-gram counts of each folded name (null for an
    empty or null name). crc32 keeps buckets stable across processes."""
    out = []
    for key in keys:
        if key is None or key == "":
            out.append(None)
            continue
        padded = f" {key} "
        grams_ = {padded[i:i + GRAM] for i in range(max(len(padded) - GRAM + 1, 1))}
        idx = np.fromiter((zlib.crc32(g.encode("utf-8")) % dim for g in grams_), dtype=np.int64, count=len(grams_))
        vec = np.bincount(idx, minlength=dim).astype(float)
        out.append(vec / np.linalg.norm(vec))
    return pd.Series(out, dtype=object)


def hashed_ngram_vectors(names: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """``(id, vector)``: L2-normalised counts of the folded name's distinct
    3-grams hashed into ``dim`` buckets. Names are folded by built-in
    expressions; the vectors are built per Arrow batch with numpy."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield _hashed_counts(keys, dim)

    return names.select("id", encode(match_key(F.col("name"))).alias("vector"))


def encode_with(names: DataFrame, load_model: Callable[[], object], dim: int) -> DataFrame:
    """``(id, vector)`` from a caller-supplied sentence model.

    ``load_model()`` returns an object with ``encode(list[str]) ->
    array (n, dim)``; it is called once per task, and names are encoded in
    Arrow batches. Vectors are L2-normalised.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            vecs = np.asarray(model.encode(texts.fillna("").tolist()), dtype=float).reshape(len(texts), dim)
            norms = np.linalg.norm(vecs, axis=1, keepdims=True)
            norms[norms == 0] = 1.0
            yield pd.Series(list(vecs / norms))

    return names.select("id", encode(F.col("name")).alias("vector"))


class VectorIndex:
    """Finds the nearest of many vectors (of length one, or zero) without comparing them all.

    The vectors stand in lists around the centres of their clusters, each with
    the smallest and the largest angle to its centre. By the triangle
    inequality, a query's angle to the centre bounds its cosine with every
    member, so a list is searched only for the queries that it can still serve.
    """

    def __init__(self, entries: np.ndarray, rounds: int = 3):
        self.entries = entries
        self.centres = entries[np.linspace(0, len(entries) - 1, int(np.ceil(np.sqrt(len(entries))))).astype(int)]
        for _ in range(rounds):
            sums = np.zeros_like(self.centres)
            np.add.at(sums, (entries @ self.centres.T).argmax(axis=1), entries)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), self.centres)
        near = entries @ self.centres.T
        owner = near.argmax(axis=1)
        self.lists = [np.flatnonzero(owner == i) for i in range(len(self.centres))]
        angles = np.arccos(np.clip(near, -1, 1))
        self.inner = np.array([angles[held, i].min(initial=np.pi) for i, held in enumerate(self.lists)])
        self.outer = np.array([angles[held, i].max(initial=0) for i, held in enumerate(self.lists)])
        self.searched = self.skipped = 0

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every query the place and the cosine of its nearest entry (the first of equals)."""
        angles = np.arccos(np.clip(queries @ self.centres.T, -1, 1))
        # Cosines are compared after rounding, which the bounds allow for.
        bounds = np.cos(np.clip(np.maximum(angles - self.outer, self.inner - angles), 0, np.pi)) + 1e-7
        best, place = np.full(len(queries), -np.inf), np.full(len(queries), len(self.entries))
        own = angles.argmin(axis=1)

        def search(held: np.ndarray, asking: np.ndarray) -> None:
            found = np.round(queries[asking] @ self.entries[held].T, 9)
            top = found.argmax(axis=1)
            likeness, at = found[np.arange(len(top)), top], held[top]
            better = (likeness > best[asking]) | (likeness == best[asking]) & (at < place[asking])
            best[asking[better]], place[asking[better]] = likeness[better], at[better]

        # The list around the closest centre comes first, so that a good entry rules out most others.
        for first in (True, False):
            for i, held in enumerate(self.lists):
                asking = np.flatnonzero(own == i if first else (own != i) & (bounds[:, i] >= best))
                if len(held) and len(asking):
                    search(held, asking)
                    self.searched += len(asking)
        self.skipped = len(queries) * len(self.lists) - self.searched
        return place, best


def nearest_vectors(queries: list[np.ndarray], entries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every query the place and the cosine of its nearest entry (the first of equals); all vectors have length one."""
    return VectorIndex(np.vstack(entries)).nearest(np.vstack(queries))


class SetIndex:
    """Finds the most similar of many sets (arrays of distinct numbers) without comparing them all.

    A list of the sets that hold it stands behind every member. A query visits
    the lists of its rarest members first. Sets that it has not met by then
    lack these members, which bounds their Jaccard similarity; once the best
    one met is above the bound, the long lists of common members are left out.
    """

    def __init__(self, entries: list[np.ndarray]):
        self.size = np.array([len(e) for e in entries])
        self.first = np.cumsum([0, *self.size])
        self.values, self.member = np.unique(np.concatenate([np.zeros(0, np.int64), *entries]), return_inverse=True)
        owner = np.repeat(np.arange(len(entries)), self.size)
        self.holders = owner[np.argsort(self.member, kind="stable")]
        self.lists = np.cumsum([0, *np.bincount(self.member, minlength=len(self.values))])
        self.compared = 0

    def nearest(self, query: np.ndarray) -> tuple[int, float]:
        """Place and similarity of the set most like ``query`` (the first of equals)."""
        at = np.searchsorted(self.values, query)
        known = at[(at < len(self.values)) & (self.values[np.minimum(at, len(self.values) - 1)] == query)] if len(self.values) else at[:0]
        known = known[np.argsort(self.lists[known + 1] - self.lists[known], kind="stable")]
        own = np.zeros(len(self.values), bool)
        own[known] = True
        met = np.zeros(len(self.size), bool)
        best, place, done, step = 0.0, 0, 0, 2
        while done < len(known) and best <= (len(known) - done) / max(1, len(query)):
            lists = [self.holders[self.lists[m] : self.lists[m + 1]] for m in known[done : done + step]]
            done, step = done + step, 2 * step
            new = np.unique(np.concatenate(lists))
            new = new[~met[new]]
            if not len(new):
                continue
            met[new] = True
            self.compared += len(new)
            size = self.size[new]
            start = np.cumsum(size) - size
            flat = np.arange(size.sum()) + np.repeat(self.first[new] - start, size)
            both = np.add.reduceat(own[self.member[flat]].astype(np.int64), start)
            likeness = both / (len(query) + size - both)
            top = int(likeness.argmax())
            if likeness[top] > best or likeness[top] == best and new[top] < place:
                best, place = float(likeness[top]), int(new[top])
        return place, best


def nearest_sets(queries: list[np.ndarray], entries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every query the place and the Jaccard similarity of the entry most like it (the first of equals)."""
    index = SetIndex(entries)
    found = [index.nearest(q) for q in queries]
    return np.array([place for place, _ in found]), np.array([likeness for _, likeness in found])


def most_alike(
    queries: DataFrame,
    catalogue: DataFrame,
    nearest: Callable[[list[np.ndarray], list[np.ndarray]], tuple[np.ndarray, np.ndarray]] = nearest_vectors,
    block_rows: int = BLOCK_ROWS,
    entry_rows: int | None = None,
) -> DataFrame:
    """For each query ``(id, value)`` the catalogue entry ``(id, value)`` most
    like it: ``id``, ``match_id`` and ``likeness`` (ties to the smallest id).

    Both sides are cut into blocks of about ``block_rows`` rows (the catalogue
    into those of ``entry_rows`` where an index is worth it), and a task
    searches one block for the entries ``nearest`` to another, of which only
    the best per query leaves the task. Every query with a value gets an entry,
    however unlike, unless the catalogue has none.
    """
    n_queries = max(1, -(-queries.count() // block_rows))
    n_entries = max(1, -(-catalogue.count() // (entry_rows or block_rows)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "value", own(n_queries).alias("row"), every(n_entries).alias("column"))
    right = catalogue.select("id", "value", own(n_entries).alias("column"), every(n_queries).alias("row"))

    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        q, c = q[q["value"].notna()], c[c["value"].notna()].sort_values("id")
        if q.empty or c.empty:
            return pd.DataFrame({"id": [], "match_id": [], "likeness": []})
        top, likeness = nearest(list(q["value"]), list(c["value"]))
        return pd.DataFrame({"id": q["id"].to_numpy(), "match_id": c["id"].to_numpy()[top], "likeness": likeness})

    schema = f"id {dict(queries.dtypes)['id']}, match_id {dict(catalogue.dtypes)['id']}, likeness double"
    tops = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInPandas(best, schema)
    top = F.min(F.struct((-F.col("likeness")).alias("unlike"), "match_id"))
    return tops.groupBy("id").agg(top.alias("top")).select("id", "top.match_id", (-F.col("top.unlike")).alias("likeness"))
