"""Corpus operators against brute-force versions, exact round trips and held-out accuracy."""

import hashlib
import io
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import curriculum, id_codes, language, line_rules, minhash, nbest, spotsigs, token_counts, toxicity, warc
from grantlake.llm.batches import shared_files
from grantlake.llm.pieces import tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows)}


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups(texts, width, percent):
    """Smallest id of each group, comparing all pairs that share a shingle."""
    sets, holders, root = {}, {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        shared = Counter(j for s in sets[i] for j in holders.get(s, ()))
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
        for j, both in shared.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_duplicate_groups_equal_all_pairs(spark, folder, texts):
    got = rows_by_id(minhash.near_duplicate_groups(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == groups(texts, 3, 85)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_crowded_buckets_lose_no_link(spark):
    # Many texts share a passage and differ by little from each other; made up for this test.
    draw = np.random.default_rng(1)
    shared = [f"common{i}" for i in range(60)]
    rows = {}
    for i in range(300):
        words = shared + [f"own{i}x{k}" for k in range(int(draw.integers(2, 25)))]
        rows[2 * i] = " ".join(words)
        rows[2 * i + 1] = " ".join([*words[:-1], "changed"])
    got = rows_by_id(minhash.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == groups(rows, 5, 80)


def test_copies_behind_other_centres_are_linked(spark):
    # Many texts quote 11 of 19 parts of a passage, and two later ones are near copies of it; made up for this test.
    draw = np.random.default_rng(2)
    passage = [f"common{i}" for i in range(950)]
    quoted = [sorted(draw.permutation(19)[:11]) for _ in range(400)]
    rows = {i: " ".join(w for k in parts for w in passage[50 * k : 50 * k + 50]) for i, parts in enumerate(quoted)}
    rows[1000] = " ".join([*passage, "first"])
    rows[1001] = " ".join([*passage, "second"])
    got = rows_by_id(minhash.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string")))
    assert got[1001]["component_id"] == 1000


def test_line_counts_equal_plain_python(spark, folder, texts):
    for i, r in rows_by_id(line_rules.document_line_quality(spark, folder)).items():
        words = re.findall(WORD, texts[i])
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {p for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for p in range(k, k + 8)}
        lines = [x for x in texts[i].split("\n") if re.search(WORD, x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[i])), len(lines) - len(set(lines)), len(repeated)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_line_rules_keep_prose_and_drop_junk(spark):
    prose = "The committee met on Tuesday to discuss the annual budget. It agreed, after some debate, on a modest increase for libraries."
    rows = [
        (1, prose),
        (2, f"{prose}\nHome | News | Sport | Contact | About\n"),
        (3, "\n".join(f"BUY### it*** now%%% {i} $$$ &&& best*** deal###" for i in range(12))),
    ]
    got = rows_by_id(line_rules.judge_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, True, False]
    assert "Sport" not in got[2]["clean_text"] and prose in got[2]["clean_text"]


def test_menus_and_doubled_marks_are_removed(spark):
    prose = "The committee met on Tuesday to discuss the annual budget.\nIt agreed, after some debate, on a modest increase for\nlibraries and schools."
    # Page furniture made up for this test.
    junk = ["Home\n\nAbout us\nContact", "Home · News · Sport · Weather", "Buy!! this!! now!!", "cheap flights hotel " * 12]
    rows = [(i, f"Budget talks\n\n{prose}\n{x}") for i, x in enumerate(junk)] + [(9, "\n".join(f"Topic {i}" for i in range(30)))]
    got = rows_by_id(line_rules.judge_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {got[i]["clean_text"] for i in range(len(junk))} == {f"Budget talks\n\n{prose}"}
    assert not got[9]["kept"]


def test_languages_of_unseen_texts(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = [r["lang"] == r["lang_pred"] for r in found.join(truth, "doc_id").where("lang is not null").collect()]
    assert np.mean(right) > 0.97


def test_toxicity_of_unseen_texts(spark):
    # Words of abuse are invented, as is the prose around them.
    draw = np.random.default_rng(0)
    plain, bad = [f"{a}{b}o" for a in "bdfglmn" for b in "aeiouy"], ["zarkut", "zarkuts", "vexmol", "vexmols"]
    rows = []
    for i in range(500):
        words = list(draw.choice(plain, int(draw.integers(5, 150))))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 40):
                words[int(draw.integers(len(words)))] = str(draw.choice(bad))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 400"))
    got = toxicity.score_texts(docs.where("doc_id >= 400"), model).join(docs.select("doc_id", "toxic"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in got]) > 0.95


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in toxicity.new_weights().items()}
    given, label = draw.normal(size=(toxicity.WINDOW, 4, toxicity.FEATURES)), np.array([0, 1, 1, 0.0])
    real = np.ones(given.shape[:2], bool)
    real[9:, 2] = False

    def loss(w):
        odds = toxicity.forward(w, np.stack([given, given[::-1]]) @ w["inputs"][:, None], real)
        return np.mean(np.log1p(np.exp(np.where(label == 1, -odds, odds))))

    found = toxicity.gradients(weights, given, real, label)
    for name, value in weights.items():
        at = tuple(int(draw.integers(n)) for n in value.shape)
        up, down = ({**weights, name: value.copy()} for _ in range(2))
        up[name][at] += 1e-3
        down[name][at] -= 1e-3
        assert found[name][at] == pytest.approx((loss(up) - loss(down)) / 2e-3, rel=0.01, abs=1e-4)


def test_mix_meets_targets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    rows = curriculum.document_mix(spark, folder).join(docs, "doc_id").collect()
    total, targets = sum(r["size"] for r in rows), {}
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        targets[source] = own[0]["target"], own[0]["source_size"]
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) and len(r["positions"]) * r["size"] == r["taken"] for r in rows)
    # Sharing out by weight again and again until no target is above twice its source.
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    weight = {s: curriculum.WEIGHTS[i % 3] for i, s in enumerate(order)}
    want, free = {}, set(order)
    while free:
        left = 1.5 * total - sum(want.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 2 * targets[s][1]}
        want |= {s: 2.0 * targets[s][1] for s in above} if above else share
        free = free - above if above else set()
    assert {s: t for s, (t, _) in targets.items()} == pytest.approx(want)


def test_token_counts_equal_the_library(spark, folder, texts):
    prefixes = token_counts.Prefixes(tokenizer_file(token_counts.MODEL))
    encode = prefixes.pieces.library.encode
    for i, r in rows_by_id(token_counts.document_token_counts(spark, folder)).items():
        n = len(encode(texts[i]))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[i].encode()), n, n > 4096)
        if r["over_limit"]:
            assert len(encode(texts[i][: r["n_chars_within"]])) <= 4096 < len(encode(texts[i][: r["n_chars_within"] + 1]))
    for text in ["a  b\n\n  c²d", "x" + " " * 40 + "y", "漢字 é 12345.", *[t[:80] for t in list(texts.values())[:10]]]:
        assert token_counts.text_counts(prefixes, text).tolist() == [len(encode(text[:k])) for k in range(1, len(text) + 1)]


def test_n_best_equal_all_segmentations():
    lattice = nbest.Lattice(tokenizer_file(nbest.MODEL))

    def every(text):
        if not text:
            yield 0.0, ()
        for k in range(1, len(text) + 1):
            if edge := lattice.edge(text[:k]):
                yield from ((edge[0] + score, edge[1] + ids) for score, ids in every(text[k:]))

    for text in ("the cat ate", "a bé xy", "the the", "q"):
        want = sorted(every(" " + text), reverse=True)[:4]
        ids, _, (best,), (others,) = lattice.encode([text], 4)
        assert [best, *(o["score"] for o in others)] == pytest.approx([score for score, _ in want])
        for other in others:
            changed = ids.tolist()
            for change in reversed(other["changes"]):
                changed[change["at"] : change["at"] + change["drop"]] = change["ids"]
            assert lattice.decode(changed) == text and changed != ids.tolist()


def test_ids_are_written_and_read_back(spark, folder, texts, tmp_path):
    encoder = id_codes.Encoder(tokenizer_file(id_codes.TOKENIZER).decode())
    got, start = rows_by_id(id_codes.document_ids(spark, folder)), 0
    for i, text in texts.items():
        ids = np.array([*encoder.library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    odd = ["", " ", "  a", "a \t b", "it's 's", "x<|endoftext|> y", "\0a \0", "a\x1cb　c"]
    ids, starts = encoder.encode(odd)
    for text, a, b in zip(odd, starts, starts[1:], strict=False):
        assert ids[a:b].tolist() == [*encoder.library.encode(text, add_special_tokens=False).ids, 0]


def test_any_token_is_addressable():
    ids = np.random.default_rng(0).choice([0, 7, 255, 256, 50_000, 70_000, 2**31], 5000).astype(np.uint32)
    block = id_codes.Block(id_codes.pack(ids))
    assert (block.tokens() == ids).all()
    assert [block.token(i) for i in range(0, 5000, 7)] == ids[::7].tolist()


def test_pages_survive_archives(spark, folder):
    pages = rows_by_id(spark.read.parquet(f"{folder}/pages.parquet"), "page_id")
    payload = {i: (r["html"] or "").encode() for i, r in pages.items()}
    last = {p: max(i for i in payload if payload[i] == p) for p in set(payload.values()) if len(p) >= 1000}
    got = rows_by_id(warc.page_archives(spark, folder), "page_id")
    for i, p in payload.items():
        to = last.get(p, i)
        want = len(p), hashlib.sha1(p).hexdigest(), "response" if to == i else "revisit", None if to == i else to
        assert tuple(got[i][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == want


def test_revisits_and_damage():
    records = [warc.record_bytes({"WARC-Type": "resource", "N": str(i)}, os.urandom(n)) for i, n in enumerate((0, 10, 200_000))]
    data = b"".join(records)
    assert [(r.headers["N"], len(r.block)) for r in warc.read_records(io.BytesIO(data))] == [("0", 0), ("1", 10), ("2", 200_000)]
    broken = bytearray(data)
    broken[len(data) - 50_000] ^= 1
    for bad in (data[:-20], bytes(broken)):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_fingerprints_follow_the_text(spark, folder, texts):
    got, order = rows_by_id(spotsigs.document_fingerprints(spark, folder)), list(texts)
    for i, follows in zip(order, [*order[1:], order[0]], strict=True):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[follows][:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other, new = spotsigs.signature_sets([text, texts[follows], edited])
        assert got[i]["fingerprint"] == spotsigs.digest(own)
        assert got[i]["near_next"] == pytest.approx(len({*own} & {*other}) / max(1, len({*own} | {*other})) if len(own) + len(other) else 1)
        assert got[i]["near_edited"] == pytest.approx(len({*own} & {*new}) / max(1, len({*own} | {*new})) if len(own) + len(new) else 1)


def test_similar_fingerprints_equal_all_pairs(spark, folder):
    found = spotsigs.fingerprints(spark.read.parquet(f"{folder}/documents.parquet")).cache()
    sets = {r["fingerprint"]: {*r["signatures"]} for r in found.collect() if r["signatures"]}
    names = sorted(sets)
    want = {(a, b) for k, a in enumerate(names) for b in names[k + 1 :] if len(sets[a] & sets[b]) >= 0.7 * len(sets[a] | sets[b])}
    assert {(r["a"], r["b"]) for r in spotsigs.similar_fingerprints(found, 0.7).collect()} == want


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "12 34"), (None, "one two"), (6, "the cat sat on the mat. " * 9000), (7, "é" * 3000)]


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_rows_have_results(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit("x") for c in ("Score", "node", "label", "bucket", "source", "lang", "url", "toxic_", "clean_text_")}
    )
    model, pages = tokenizer_file(nbest.MODEL), docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"), "url")
    written = id_codes.write_ids(docs, str(tmp_path / "ids"), tokenizer_file(id_codes.TOKENIZER)) if rows else None
    results = [
        toxicity.score_texts(docs, toxicity.fit(docs.withColumn("toxic", F.lit(1)))),
        spotsigs.compare_edited(docs),
        curriculum.assign_positions(docs),
        token_counts.count_tokens(docs, model),
        nbest.segment_texts(docs, model),
        warc.read_pages(warc.write_archives(pages, str(tmp_path / "warc")), str(tmp_path / "warc")),
        line_rules.judge_lines(docs),
        minhash.near_duplicates(docs),
        language.identify(docs, language.fit(docs)),
        *([id_codes.read_ids(written, str(tmp_path / "ids"))] if rows else []),
    ]
    for result in results:
        assert len(result.collect()) == len(rows)


def test_shared_paths(tmp_path):
    for name in (str(tmp_path), f"file://{tmp_path}", f"file:{tmp_path}"):
        assert shared_files(name)[1] == str(tmp_path)
