"""Corpus operators against brute force on small invented texts, odd rows included."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from plantlens.llm import (benchmark_leaks, exact_copies, licences, mixing, near_copies, quality, repeated_lines,
                           repeated_passages, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, shared lines and passages, nulls, empty texts, odd blanks and one very long text."""
    rng = random.Random(5)
    base, passage, line = sentence(rng, 120), sentence(rng, 45), "Shared  Footer line of this invented site " + sentence(rng, 4)
    texts = [None, "", " \n\t ", "É a b", "short one", "Short ONE", "w", base, base, base.upper()]
    for i in range(12):
        words = base.split()
        for _ in range(i // 2):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [f"{sentence(rng, 30)} {passage} {sentence(rng, 20)}" for _ in range(4)]
    texts += [f"{sentence(rng, 20)}\n{line}  \n{sentence(rng, 10)}\n\n{line.upper() if i % 2 else line}" for i in range(6)]
    texts += [sentence(rng, 30_000), " ".join(["same"] * 80), passage]
    return [(i * 3 + 1, t, "en", (None, "a", "b", "c")[i % 4], 0, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mixing_meets_targets(spark, docs, rows, nothing):
    weights = spark.createDataFrame([(None, 1.0), ("a", 2.0), ("b", 30.0)], "source string, weight double")
    got = mixing.mix_sources(docs, weights).collect()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in got} == size
    assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3 for r in got)
    source = {r[0]: r[3] for r in rows}
    total = Counter()
    for r in got:
        total[source[r["doc_id"]]] += r["size"]
    # b stops at three times its size; null and a share the rest by weight, within their own limits; c has no weight.
    target = {source[r["doc_id"]]: r["target"] for r in got}
    assert target["c"] == 0 and target["b"] == pytest.approx(min(3 * total["b"], sum(total.values()) * 30 / 33))
    assert all(target[s] <= 3 * total[s] + 1e-6 for s in total)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs, weights).collect()))
    repeated = Counter(r["doc_id"] for r in mixing.repeat_documents(docs, mixing.mix_sources(docs, weights)).collect())
    assert repeated == {r["doc_id"]: r["copies"] for r in got if r["copies"]}
    assert mixing.mix_sources(nothing, weights).count() == 0


def test_mixed_corpus_holds_each_document_as_often_as_the_mix_says(docs):
    mix = mixing.mix_sources(docs, mixing.rotating_weights(docs))
    want = {r["doc_id"]: r["copies"] for r in mix.where("copies > 0").collect()}
    assert Counter(r["doc_id"] for r in mixing.repeat_documents(docs, mix).collect()) == want
    assert max(want.values()) > 1


def test_mixing_takes_near_the_target_of_each_source(spark):
    many = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 7)) AS text",
                                        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('s', id % 5) END AS source")
    got = mixing.mix_sources(many, mixing.rotating_weights(many)).join(many, "doc_id")
    for r in got.groupBy("source", "target").sum("taken").collect():
        assert r["sum(taken)"] == pytest.approx(r["target"], rel=0.02)


def test_shards_are_gapless_and_only_grow_into_the_new_one(docs, rows, nothing):
    got = sharding.assign_shards(docs, 4).collect()
    assert len(got) == len(rows)
    for shard in {r["shard"] for r in got}:
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in got)
    assert {r["doc_id"]: r["size"] for r in got} == {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    assert sharding.assign_shards(nothing).count() == 0


@pytest.mark.parametrize("filter_bits", [64, exact_copies.FILTER_BITS])
def test_exact_copies_match_brute_force(docs, rows, nothing, filter_bits):
    """A filter with far too few bits must not change the result."""
    groups = {}
    for r in rows:
        groups.setdefault(fold(r[1]), []).append(r[0])
    want = {r[0]: (max(groups[fold(r[1])]), len(groups[fold(r[1])]), hashlib.sha256(fold(r[1]).encode()).hexdigest()) for r in rows}
    got = exact_copies.group_copies(docs, filter_bits).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    assert exact_copies.group_copies(nothing).count() == 0


def test_only_a_to_z_are_folded(spark):
    letters = [*"AZÉİΣ", "\u2c2f", "\ua7c0", "\ua7cb", "\ua7d0", "\U00010570"]
    docs = spark.createDataFrame([(i, f"Same {c}{lower}") for i, c in enumerate(letters) for lower in ("", c.lower())], "doc_id long, text string")
    folded = {r["text"]: r["f"] for r in docs.select("text", exact_copies.fold_ascii(docs["text"]).alias("f")).collect()}
    assert folded == {t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in folded}


def test_shared_lines_match_brute_force(docs, rows, nothing):
    key = lambda x: fold(x.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for r in rows:
        for x in (r[1] or "").split("\n"):
            holders.setdefault(key(x), set()).add(r[0])
    gone = lambda i, x: len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and i != max(holders[key(x)])
    want = {r[0]: "\n".join(x for x in (r[1] or "").split("\n") if not gone(r[0], x)) for r in rows}
    got = repeated_lines.drop_shared_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want
    dropped = {r[0]: sum(gone(r[0], x) for x in (r[1] or "").split("\n")) for r in rows}
    assert {r["doc_id"]: r["n_dropped"] for r in got} == dropped and sum(dropped.values()) > 0
    assert repeated_lines.drop_shared_lines(nothing).count() == 0


def test_repeated_passages_match_brute_force(docs, rows, nothing):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for doc, w in words.items():
        cut = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[doc] = (" ".join(x for j, x in enumerate(w) if j not in cut), len(w), len(cut))
    got = repeated_passages.cut_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == want
    assert repeated_passages.cut_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies_match_brute_force(docs, rows, nothing, width):
    sets = {}
    for r in rows:
        w = WORD.findall(fold(r[1]))
        sets[r[0]] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {d: d for d in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_copies.group_near_copies(docs, width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert near_copies.group_near_copies(nothing).count() == 0


def test_leaks_survive_substitutions_and_block_cuts(spark, docs, nothing):
    rng = random.Random(8)
    items = [(i, " ".join(f"q{rng.randrange(10**6)}" for _ in range(n))) for i, n in enumerate((20, 30, 6, 40))] + [(9, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    swapped = items[1][1].split()
    swapped[4], swapped[15], swapped[25] = "x", "y", "z"
    half = " ".join(items[3][1].split()[:20])
    added = [(1001, f"before, {items[0][1].upper()}! after"), (1002, " ".join(swapped)), (1003, f"a {items[2][1]} b"), (1004, half)]
    leaky = docs.select("doc_id", "text").union(spark.createDataFrame(added, "doc_id long, text string"))
    for block_words in (10, 10_000):
        got = benchmark_leaks.find_leaks(leaky, benchmark, block_words=block_words).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == {(1001, 0), (1002, 1), (1003, 2), (1004, 3)}
    assert benchmark_leaks.without_leaks(leaky, benchmark).count() == leaky.count() - 4
    assert benchmark_leaks.find_leaks(nothing, benchmark).count() == 0
    assert benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_in_quotes_and_around_words_put_in_or_left_out(spark):
    rng = random.Random(9)
    words = [f"q{rng.randrange(10**6)}" for _ in range(60)]
    long, short = words[:40], words[40:]
    benchmark = spark.createDataFrame([(0, " ".join(long)), (1, " ".join(short))], "item_id long, text string")
    texts = [(1, ["a", *long[25:38], "b"]), (2, [*short[:10], "new", *short[10:]]), (3, short[:10] + short[11:]), (4, long[:12]),
             (5, ["a", "b", *long[:6], "c", "d", "e", "f", *long[20:26]])]
    got = benchmark_leaks.find_leaks(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string"), benchmark)
    assert {tuple(r) for r in got.collect()} == {(1, 0, 1, 13 / 40), (2, 1, 0, 1.0), (3, 1, 0, 19 / 20)}


def test_benchmark_blocks_count_words_between_any_blanks(spark):
    benchmark = spark.createDataFrame([(i, "\n".join(["één", "two"] * 10)) for i in range(6)], "item_id long, text string").coalesce(1)
    assert [len(block.ids) for block in benchmark_leaks._blocks(benchmark, 40, 0.8)] == [2, 2, 2]


def test_leaks_in_upper_case_are_found_in_any_script(spark):
    texts = ["η γρήγορη αλεπού πηδά πάνω από τον τεμπέλη σκύλο στους δρόμους", "быстрая лиса прыгает через ленивую собаку у реки",
             "él comió piñas rápidas según decía también aquél señor"]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, t.upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["matched"]) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {
        (i, i, 1.0) for i in range(len(texts))}


@pytest.mark.parametrize("length", range(5, 11))
def test_short_benchmark_texts_are_found_whichever_words_are_replaced(length):
    text = [f"w{i}" for i in range(length)]
    index = benchmark_leaks.BenchmarkIndex.build([0], [" ".join(text)])
    for replaced in itertools.combinations(range(length), length // 5):
        changed = " ".join("x" if i in replaced else w for i, w in enumerate(text))
        block = next(benchmark_leaks._words(pa.array([changed])))
        assert [x[:2] for x in index.search(block, 0.8)] == [(0, 0)], replaced


def test_licences_are_found_in_lines_and_long_texts(spark, docs, nothing):
    mit = licences.NOTICES["MIT"][2]
    texts = [(1, "prose here\nReleased under the MIT License.\nmore prose"), (2, "Licensed under CC BY 4.0"), (3, mit.replace(". ", ".\n")),
             (4, "the license plate was released under the bridge"), (5, "two words")]
    got = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in got} == {(1, "MIT"), (2, "CC-BY-4.0"), (3, "MIT")}
    assert licences.find_licences(docs).count() == licences.find_licences(nothing).count() == 0


def test_standard_notices_and_full_texts_name_their_licence(spark):
    """Notices in their standard wording, and each full text between invented prose with other line breaks."""
    gnu = ("This {} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software "
           "Foundation, either version {} of the License, or\n(at your option) any later version.\n\nThis program is distributed in the hope")
    redistribution = (licences.TEXTS / "BSD-3-Clause.txt").read_text().replace("the copyright holder nor", "Example Inc. nor")
    want = [("GPL-3.0", gnu.format("program is free software:", "General Public License", "3")),
            ("GPL-2.0", gnu.format("program is free software;", "General Public License", "2")),
            ("LGPL-2.1", gnu.format("library is free software;", "Lesser General Public License", "2.1")),
            ("AGPL-3.0", gnu.format("program is free software:", "Affero General Public License", "3")),
            ("BSD-3-Clause", redistribution)]
    want += [(path.stem, path.read_text()) for path in licences.TEXTS.glob("*.txt")]
    texts = [(i, "Some prose before it. " + "\n".join(re.findall(r"(?:\S+\s*){1,9}", text)) + " and prose after it") for i, (_, text) in enumerate(want)]
    got = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    found = {i: {r["licence"]: r["dice"] for r in got if r["doc_id"] == i} for i in range(len(want))}
    assert [max(found[i], key=found[i].get, default=None) for i in range(len(want))] == [name for name, _ in want]
    assert all(set(found[i]) == {name} for i, (name, _) in enumerate(want)), found


def test_licence_notices_are_found_inside_lines_and_across_them(spark):
    version_3 = "This work is licensed under the GNU General Public License, version 3."
    texts = [(1, "The tool is used daily. Released under the MIT License. See the site for more."),
             (2, "The tool is used daily and\n" + version_3.replace("GNU ", "GNU\n") + " See the\nsite for more."),
             (3, "Papers released under the MIT Press imprint are listed on the site."), (4, None)]
    got = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in got} == {(1, "MIT"), (2, "GPL-3.0")}


def test_one_near_copy_stays_where_ids_are_null_or_repeated(spark, tmp_path):
    rng = random.Random(4)
    same, unnamed, other, clean = (sentence(rng, 50) for _ in range(4))
    rows = [(1, same), (1, same), (None, unnamed), (None, unnamed), (3, other), (7, other), (7, clean), (None, same), (8, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    got = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert Counter(map(tuple, got.collect())) == Counter([(1, same), (None, unnamed), (3, other), (7, clean), (8, None)])


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: poor ones shout or stammer, toxic ones hold an invented insult."""
    rng, texts, labels = random.Random(3), [], []
    for i in range(900):
        poor, toxic = i % 5 == 0, i % 4 == 0
        words = sentence(rng, rng.randrange(20, 60)).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grumblo!", "zorkface", "ZORKFACE,"])
        text = " ".join(words)
        texts.append((i, (text.upper().replace(" ", "!! ") if i % 2 else " ".join([words[0]] * 30) + " " + text) if poor else text, "en"))
        labels.append((i, int(not poor), int(toxic)))
    texts += [(5000, None, None), (5001, "", "xx")]
    return (spark.createDataFrame(texts, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, label, accuracy", [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)])
def test_classifiers_are_right_on_held_out_texts(labelled, score, label, accuracy):
    docs, labels = labelled
    got = score(docs, labels)
    assert got.count() == docs.count() and got.where("score IS NULL OR score < 0 OR score > 1 OR held_out IS NULL").count() == 0
    unseen = got.where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r[label] for r in unseen) / len(unseen) >= accuracy
    assert score(docs.limit(0), labels).count() == 0 and score(docs.limit(5), labels.limit(0)).count() == 5
