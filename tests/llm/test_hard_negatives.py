"""Hard negatives against a plain ranking of all rows."""

from __future__ import annotations

import random

import numpy as np

from matchfold.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def plain_mining(rows: list[tuple]) -> set[tuple]:
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % 100:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in whole.items() if i != anchor)
        for top, positive in [(-s, i) for s, i in scores if whole[i][0] == label][:5]:
            window = [(i, -s) for s, i in scores if whole[i][0] != label and 80 * top <= -100 * s <= 100 * top][:5]
            found |= {(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(window, 1)}
    return found


def test_negatives_equal_a_plain_ranking(spark, monkeypatch):
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [c + rng.gauss(0, 0.7) for c in centres[rng.randrange(3)]], rng.randrange(3)) for i in range(0, 1500)]
    rows += [(i, rows[300][1], i % 2) for i in range(1500, 1540)]  # ties
    rows += [(1600, [0.0] * 6, 1), (1700, [-x for x in centres[0]], 2), (1800, rows[5][1], 9)]
    odd = [(1, None, 1, None), (2, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, None), (3, [float("nan")] * 6, 1, None), (4, [float("inf")] * 6, 1, None), (6, [1.0] * 6, None, None), (None, [1.0] * 6, 1, None)]
    rows = [r for r in rows if r[0] not in {o[0] for o in odd}]
    table = spark.createDataFrame([(*r, 0.0) for r in rows] + odd + [(*rows[0], 0.0)], SCHEMA).repartition(4)
    whole = hard_negatives.whole_vectors(table)
    want = plain_mining(rows)
    assert len(want) > 100
    for rows_per_block, anchors_per_block in ((8192, 8192), (200, 2)):
        monkeypatch.setattr(hard_negatives, "ROWS", rows_per_block)
        monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_per_block)
        got = [tuple(r) for r in hard_negatives.mine(whole, whole.where("vec_id % 100 = 0")).collect()]
        assert len(got) == len(want) and set(got) == want


def test_scores_beyond_the_whole_numbers_of_a_double_are_exact(spark, monkeypatch):
    """Long vectors among short ones, so that blocks of both kinds meet."""
    rng = random.Random(4)
    rows = [(i, [rng.gauss(1, 1) * (5e5 if i % 3 else 1) for _ in range(6)], rng.randrange(2)) for i in range(300)]
    # These score below all others, and far below what a long integer holds.
    rows += [(i, [-1e15] * 6, 1) for i in range(301, 304)]
    rows = [r for r in rows if r[0] % 100 or min(r[1]) > 0] + [(400, [5e5] * 6, 1), (500, [1.5] * 6, 0)]
    whole = hard_negatives.whole_vectors(spark.createDataFrame([(*r, 0.0) for r in rows], SCHEMA))
    want = plain_mining(rows)
    assert max(r[4] for r in want) > 1 << 53
    for rows_per_block in (8192, 20):
        monkeypatch.setattr(hard_negatives, "ROWS", rows_per_block)
        got = [tuple(r) for r in hard_negatives.mine(whole, whole.where("vec_id % 100 = 0")).collect()]
        assert len(got) == len(want) and set(got) == want


def test_blocks_meet_when_each_lies_in_a_partition_of_its_own(spark, monkeypatch):
    """Small tables are otherwise gathered in one partition."""
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.5, 1) for _ in range(4)], rng.randrange(3)) for i in range(900)]
    whole = hard_negatives.whole_vectors(spark.createDataFrame([(*r, 0.0) for r in rows], SCHEMA))
    monkeypatch.setattr(hard_negatives, "ROWS", 200)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in hard_negatives.mine(whole, whole.where("vec_id % 100 = 0")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = plain_mining(rows)
    assert len(got) == len(want) and set(got) == want


def test_reading_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 3)) * 100
    runs = list(hard_negatives.SortedLists(vectors).best_first(vectors[0]))
    for i, (_, _, bound) in enumerate(runs):
        assert all(scores.max(initial=-np.inf) <= bound for _, scores, _ in runs[i + 1 :])
    first, scores, bound = runs[0]
    assert len(first) < 1500 and bound < np.sort(scores)[-5]


def test_empty_tables(spark):
    empty = hard_negatives.whole_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.mine(empty, empty).count() == 0
