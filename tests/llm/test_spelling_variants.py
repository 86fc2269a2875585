"""Spelling variants against comparing all pairs of words in plain Python."""

import random
import re
from collections import Counter

from plantlens.llm.spelling_variants import group_spellings

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def by_hand(texts):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    letters = "abcé×ÿÉ"
    words = ["".join(rng.choice(letters) for _ in range(rng.choice([4, 5, 5, 6, 7]))) for _ in range(250)]
    chain = ["colours", "colour", "colout", "bolout"]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 30 for i in range(250)], k=60)) for _ in range(120)]
    texts += [", ".join([w] * 4 ** (4 - i)) for i, w in enumerate(chain)] + [None, "", "COLOUR-colour_Colour 漢字漢字漢字", texts[0], texts[0]]
    df = spark.createDataFrame([(None if i % 5 == 0 else i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    want = by_hand(texts)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(df).collect()}
    assert got == want
    assert want["bolout"][1] == "colours"


def test_empty_table_has_no_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
