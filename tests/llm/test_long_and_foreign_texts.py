"""Texts that are very long, lack spaces, or are written with vowel signs."""

import itertools

import numpy as np
import pytest

from grantlake.llm import line_rules, nbest, toxicity
from grantlake.llm.pieces import tokenizer_file


@pytest.fixture(scope="module")
def lattice():
    return nbest.Lattice(tokenizer_file(nbest.MODEL))


def test_search_equals_all_segmentations(lattice):
    for word in (" therein", " banana", " aaaaaaa", " über"):
        found = []
        for cuts in itertools.product((0, 1), repeat=len(word) - 1):
            ends = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
            parts = [lattice.edge(word[a:b]) for a, b in itertools.pairwise(ends)]
            if all(parts):
                found.append((sum(p[0] for p in parts), tuple(i for p in parts for i in p[1])))
        found.sort(reverse=True)
        for n in (1, 3, 20):
            got = lattice.search(word, n)
            assert np.allclose([s for s, _ in got], [s for s, _ in found[:n]]) and len({i for _, i in got}) == len(got)
            assert {(round(s, 9), i) for s, i in got} <= {(round(s, 9), i) for s, i in found}


def test_a_million_letters_without_a_space(lattice):
    letters = "".join(np.random.default_rng(6).choice(list("etaoinshrdlu"), 1_000_000))
    ids, _, _, others = lattice.encode([letters], 3)
    assert lattice.decode(ids.tolist()) == letters and len(others[0]) == 2


def test_prose_with_vowel_signs_is_kept(spark):
    # "The committee discussed the annual budget on Tuesday and agreed on a small increase", in Hindi and Burmese; made up for this test.
    hindi = "समिति ने मंगलवार को वार्षिक बजट पर चर्चा की और पुस्तकालयों के लिए थोड़ी वृद्धि पर सहमति जताई।"
    burmese = "ကော်မတီသည် အင်္ဂါနေ့တွင် နှစ်စဉ်ဘတ်ဂျက်ကို ဆွေးနွေးခဲ့ပြီး စာကြည့်တိုက်များအတွက် တိုးမြှင့်ရန် သဘောတူခဲ့သည်။"
    rows = [(i, " ".join([line] * n)) for i, (line, n) in enumerate([(hindi, 1), (burmese, 1), (burmese, 3)])]
    got = line_rules.judge_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in got] == [text for _, text in rows]


def test_toxicity_learns_from_long_texts_alone(spark):
    # Words made up for this test.
    draw = np.random.default_rng(7)
    clean, bad = [f"calm{c}" for c in "abcdefghij"], [f"vile{c}" for c in "klmnop"]
    text = lambda toxic: " ".join(draw.choice(clean + bad if toxic else clean, 4000))
    rows = [(i, text(i % 2), i % 2) for i in range(40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled)
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_texts(labelled, model).collect()}
    assert all(got[i] == toxic for i, _, toxic in rows)
    blank = spark.createDataFrame([(1, "", 0), (2, "12", 1)], labelled.schema)
    assert toxicity.fit(blank) is None
