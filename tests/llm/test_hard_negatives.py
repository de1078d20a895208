import math
import random

import numpy as np
from pyspark.sql import functions as F

from vitalspark.llm import hard_negatives
from vitalspark.llm.hard_negatives import highest, mine_hard_negatives

SCHEMA = "key long, vec array<float>, kind int, id string, label string, row string, block int"


def plain_negatives(rows):
    """The same by comparing every anchor with every row."""
    usable = {}
    for key, vec, kind in rows:
        if None not in (key, vec, kind) and all(x is not None and math.isfinite(x) for x in vec):
            whole = [math.floor(256 * float(np.float32(x))) for x in vec]
            usable[key] = min(usable.get(key, (kind, whole)), (kind, whole))
    out = set()
    for a, (kind, vec) in usable.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vec, other)), key, k) for key, (k, other) in usable.items() if key != a)
        for score, p, _ in [s for s in scored if s[2] == kind][:5]:
            fits = [(s, n) for s, n, k in scored if k != kind and -50 * score <= -100 * s <= -95 * score][:3]
            out |= {(a, p, rank, n, -score, -s) for rank, (s, n) in enumerate(fits, 1)}
    return out


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "x", "x", "x", 0) for r in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("key") % 5 == 0, "key", "vec", "kind").collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_same_as_comparing_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    centre = [draw.gauss(0, 0.3) for _ in range(6)]
    rows = [(i, [c + draw.gauss(0, 0.25) for c in centre], draw.randrange(4)) for i in range(300)]
    rows += [(i, rows[0][1], i % 3) for i in range(300, 380)]         # one vector many times
    rows += [(380, [0.0] * 6, 1), (385, [-c for c in centre], 2), (390, centre[:3], 1), (395, [], 1), (395, [], 1),
             (400, None, 1), (405, centre, None), (None, centre, 1), (410, [None] + centre[1:], 1),
             (415, [float("nan")] + centre[1:], 1), (420, [float("inf")] + centre[1:], 1), (425, [900.0] * 6, 9)]
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    monkeypatch.setattr(hard_negatives, "CELLS", 500)
    expected = plain_negatives(rows)
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_few_or_no_rows(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(5, [1.0], 1)]) == set()
    assert mined(spark, [(5, [1.0], 1), (6, [1.0], 1), (7, [0.7], 2), (8, [0.97], 2)]) == plain_negatives(
        [(5, [1.0], 1), (6, [1.0], 1), (7, [0.7], 2), (8, [0.97], 2)]) != set()


def test_ties_go_to_the_earlier_column():
    scores = np.array([[1, 3, 3, 3, 2], [-np.inf, 0, -np.inf, -np.inf, 0]])
    assert [x.tolist() for x in highest(scores, 2)] == [[0, 0, 1, 1], [1, 2, 1, 4]]
