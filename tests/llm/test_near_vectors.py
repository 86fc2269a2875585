"""Near vectors against comparing all pairs."""

import numpy as np
import pytest

from plantlens.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links string, cell string"


def by_hand(rows, least=0.95):
    good = {i: np.array(v) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    unit = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, v in good.items()}
    links = {i: [j for j in ids if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least] for i in ids}
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i in ids:
            low = min([group[i], *(group[j] for j in links[i])])
            changed, group[i] = changed or low < group[i], low
    return {i: (len(links.get(i, [])), group[i], group[i] == i) for i, _ in rows}


def some_vectors():
    """Loose clusters whose members are partly within reach of each other, a chain, copies and unusable vectors."""
    rng = np.random.default_rng(1)
    vectors = []
    for size in (64, 24, 3):
        for spread in (0.02, 0.2, 0.3, 0.4):
            centre = rng.standard_normal(size)
            vectors += [centre + spread * rng.standard_normal(size) for _ in range(40)]
    turn = np.linspace(0, 2, 12)
    vectors += [np.concatenate(([np.cos(t), np.sin(t)], np.zeros(62))) for t in turn]
    vectors += [vectors[0], vectors[0], vectors[0] * 1e200, vectors[0] * 1e-200, -vectors[0]]
    rows = [(i, v.tolist()) for i, v in enumerate(rng.permutation(np.array(vectors, dtype=object)))]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("cell_rows", [near_vectors.CELL_ROWS, 32])
def test_links_equal_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    rows = some_vectors()
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.group_near_vectors(df).collect()}
    assert got == by_hand(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in near_vectors.group_near_vectors(df).na.fill(-1).collect())
    assert got == [(-1, 0, -1, False), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_empty_table(spark):
    assert near_vectors.group_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
