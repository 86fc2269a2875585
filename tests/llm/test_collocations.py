"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from plantlens.llm import collocations
from plantlens.llm.collocations import mine_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def by_hand(rows, min_count, most_words=5):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, most_words + 1):
                count[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in often.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out[lang, " ".join(p)] = (a, f[p[:k]], f[p[k:]], total[lang], score)
    return out


def found(df):
    return {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in df.collect()}


def test_collocations_equal_a_full_count(spark):
    rng = random.Random(3)
    vocabulary = ["new", "York", "city", "the", "of", "É", "été", "a", "x y", "New"]
    rows = []
    for i in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            words[5:5] = ["press", "line", "number", "Two", "runs", "hot"]
        text = "".join(w + rng.choice([" "] * 8 + ["  ", "\t", ", ", ".", "\n", "\r\n"]) for w in words)
        rows.append((i if i % 7 else None, text, [None, "en", "fr", "und"][i % 4], "clash"))
    rows += [rows[3]] * 4 + [(1, None, "en", None), (2, "", None, None), (3, "of the " * 4000, "fr", None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(mine_collocations(df, min_count=6)) == by_hand(rows, 6)
    assert found(mine_collocations(df, min_count=6, most_words=2)) == by_hand(rows, 6, 2)


def test_empty_table_has_no_collocations(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_sends_each_frequent_phrase_once(spark, monkeypatch):
    texts = ["one two. two three"] * 20 + ["one two three"]
    rows = [(i, text, "en", None) for i, text in enumerate(texts)]
    frequent = collocations._frequent_short(spark.createDataFrame(rows, SCHEMA), 20, 5)
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"] * 7, "text": texts[at:at + 7]}) for at in (0, 7, 14)]

    def sent():
        return [(r["prefix"], dict(zip(r["words"], r["times"]))) for b in collocations._stripes(5, frequent)(iter(batches)) for r in b.to_pylist()]

    # "one two three" occurs once, though both its pairs are frequent
    once = sent()
    assert sorted(once, key=str) == sorted([(None, {"": 83}), ("", {"one": 21, "two": 41, "three": 21}), ("one", {"two": 21}), ("two", {"three": 21})], key=str)
    monkeypatch.setattr(collocations, "HELD", 2)
    parts = Counter()
    for prefix, words in sent():
        parts.update({(prefix, word): n for word, n in words.items()})
    assert parts == {(prefix, word): n for prefix, words in once for word, n in words.items()}


def test_more_input_splits_send_no_more_stripes(spark):
    docs = spark.createDataFrame([("en", "one two three. two four")] * 320, "lang string, text string")
    few, many = (collocations._sent_stripes(docs.repartition(splits), 100, 5).count() for splits in (4, 32))
    assert few == many
