"""Mined negatives against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantwatch.llm.hard_negatives import mine_hard_negatives, scores_within, summarise

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def mined_by_comparing_all(rows, is_anchor, scale=256):
    rows = {i: ([math.floor(scale * x) for x in vector], label) for i, vector, label in rows}
    result = []
    for anchor in filter(is_anchor, rows):
        scores = sorted((-sum(x * y for x, y in zip(rows[anchor][0], vector)), i)
                        for i, (vector, _) in rows.items())
        same = [s for s in scores if rows[s[1]][1] == rows[anchor][1] and s[1] != anchor]
        other = [s for s in scores if rows[s[1]][1] != rows[anchor][1]]
        for p, positive in same[:5]:
            fitting = [s for s in other if 50 * -p <= 100 * -s[0] <= 95 * -p]
            result += [(anchor, positive, k, i, -p, -s) for k, (s, i) in enumerate(fitting[:3], 1)]
    return sorted(result)


@pytest.mark.parametrize("scale", [1.0, 1e3, 1e5])
def test_negatives_match_all_pairs(spark, scale):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 40))
    rows = []
    for i in range(300):
        vector = centres[draw.integers(6)] + draw.normal(size=40) * draw.choice([0.0, .3, 1])  # some are equal
        rows.append((i, (vector * scale).astype(np.float32).tolist()[:40 - i % 2], int(draw.integers(4))))
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = mine_hard_negatives(table, F.col("vec_id") % 7 == 0).collect()
    assert sorted(map(tuple, got)) == mined_by_comparing_all(rows, lambda i: i % 7 == 0)


def test_bounds_rule_out_pairs_but_none_in_range():
    draw = np.random.default_rng(1)
    levels = np.repeat(draw.normal(size=(400, 8)) * 100, 8, axis=1)
    values = np.floor(levels + draw.normal(size=(400, 64)) * 5)
    block = summarise(np.arange(400), np.zeros(400), values)
    exact = values @ values.T
    low, high = np.full(400, 150_000.0), np.full(400, 400_000.0)
    left, scores, possible = scores_within(block, block, low, high)
    assert (scores == exact[:, left]).all()
    assert possible.mean() < .3
    kept = np.zeros(exact.shape, bool)
    kept[:, left] = possible
    assert not ((exact >= 150_000) & (exact <= 400_000) & ~kept).any()


def test_odd_and_empty_tables(spark):
    vector = [1.0, 0.5]
    rows = [(0, vector, 1, ""), (None, vector, 1, ""), (1, None, 1, ""), (2, vector, None, ""), (3, [1.0, None], 1, ""),
            (4, [float("nan"), 1.0], 1, ""), (5, [float("-inf"), 1.0], 2, ""), (6, vector, 1, ""), (6, vector, 1, ""),
            (7, [0.75, 0.25], 2, ""), (8, [], 2, "")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in got] == [(0, 6, 1, 7, 81_920, 57_344)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
