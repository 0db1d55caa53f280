import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string, caps int"


def made_up_vectors(n, width=8, seed=3):
    """Invented vectors around a few directions, with many equal ones, NULLs and non-finite components."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = centres[rng.randrange(6)]
        vector = [round(x + rng.gauss(0, 0.3), 2) for x in centre] if i % 3 else [round(x, 1) for x in centres[0]]
        rows.append((i, vector, rng.randrange(4), "x", "y", 1))
    odd = [(n, None, 1), (n + 1, [1.0, None] + [0.0] * 6, 1), (n + 2, [math.nan] * 8, 1), (n + 3, [math.inf] * 8, 1),
           (n + 4, [1.0] * 8, None), (n + 5, [0.0] * 8, 1), (None, [1.0] * 8, 1), (n + 6, [1.5, 2.5], 2)]
    return rows + [(*r, "x", "y", 1) for r in odd] + rows[:2]


def plain_negatives(rows, is_anchor, k=5):
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i, label] = [math.floor(256 * x) for x in v]
    out = []
    for (a, label), vector in usable.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for (i, other), v in usable.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:k]:
            near = [(i, -s) for s, i, other in ranked if other != label and 80 * -score <= 100 * -s <= 100 * -score][:k]
            out += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [40, 100_000])
def test_equals_comparing_all_rows(spark, block_rows):
    rows = made_up_vectors(300)
    # Single precision first, as stored.
    frame = spark.createDataFrame(rows, SCHEMA)
    stored = [tuple(r) for r in frame.collect()]
    got = hard_negatives(frame, F.col("vec_id") % 7 == 0, block_rows=block_rows)
    want = plain_negatives(stored, lambda i: i % 7 == 0)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_no_anchors_and_huge_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 7 == 0).collect() == []
    some = spark.createDataFrame(made_up_vectors(20), SCHEMA)
    assert hard_negatives(some, F.col("vec_id") < 0).collect() == []
    huge = spark.createDataFrame([(i, [1e30, 1.0], i % 2, "", "", 0) for i in range(6)], SCHEMA)
    rows = hard_negatives(huge, F.col("vec_id") == 0).collect()
    assert {(r.positive_id, r.negative_id) for r in rows} == {(p, n) for p in (2, 4) for n in (1, 3, 5)}
