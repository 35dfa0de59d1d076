import math

import numpy as np
from pyspark.sql import functions as F

from triplake.llm.hard_negatives import hard_negatives


def _expected(rows, anchors):
    """Every pair scored with Python's whole numbers."""
    finite = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    coded = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and finite(v)}
    out = []
    for a in (i for i in coded if i % anchors == 0):
        scored = sorted((-sum(p * q for p, q in zip(coded[a][1], v)), i, label) for i, (label, v) in coded.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == coded[a][0]][:5]:
            window = [x for x in scored if x[2] != coded[a][0] and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(window, 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark):
    # Made-up vectors: groups with ties and copies, rare labels, and odd rows.
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=12) * 0.3).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, rows[30][2]) for i in range(80)]
    rows += [(700, 9, rows[0][2]), (710, 8, rows[1][2]), (711, 8, rows[2][2])]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1.0], [1.0] * 20, [1e8] * 12, [-3e9] + [1e9] * 11]
    rows += [(720 + i, i % 2, v) for i, v in enumerate(odd)] + [(740, None, rows[0][2]), (None, 1, rows[0][2])]
    rows += rows[:3]  # repeated rows
    table = spark.createDataFrame([(i, label, v, "x", 0) for i, label, v in rows], "vec_id bigint, label int, embedding array<double>, codes string, rank int")
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, F.col("label"))
    want = _expected(rows, 10)
    assert len(want) > 1000 and sorted(tuple(r) for r in got.collect()) == want
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0, F.col("label")).count() == 0
