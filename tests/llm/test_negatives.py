"""Hard negatives against a search through all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from restwave.llm.negatives import LONG, mine_hard_negatives, products

VECTOR = "vec_id long, embedding array<double>, label int, score string"


def expected_negatives(rows):
    """(anchor, positive, rank, negative, both scores) found one by one for every tenth vector."""
    good = sorted((i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label, _ in rows if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v))
    out = []
    for anchor, label, a in good:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, other, b in good)
        positives = [(i, -s) for s, i, other in scored if other == label and i != anchor][:5]
        for positive, p in positives:
            close = [(i, -s) for s, i, other in scored if other != label and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.3, 1e5])
def test_negatives_equal_a_search_through_all_rows(frame, scale):
    rng = np.random.default_rng(1)
    # Few different values, so that many scores are equal.
    rows = [(i, (rng.integers(-2, 5, 6) * scale).tolist(), int(rng.integers(3)), "x") for i in range(150)]
    rows += [(200, None, 1, "x"), (210, [1.0, None], 1, "x"), (220, [float("nan")] * 6, 1, "x"), (230, [float("inf")] * 6, 1, "x"), (240, [1.0] * 6, None, "x"), (250, [], 1, "x")]
    rows += [(260, [scale, scale], 0, "x"), (270, [0.0] * 6, 7, "x")]
    found = mine_hard_negatives(frame(rows, VECTOR), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected_negatives(rows)


def test_no_vectors_have_no_negatives(frame):
    assert mine_hard_negatives(frame([], VECTOR), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame([(1, [1.0], 1, "x")] * 3, VECTOR), F.lit(True)).count() == 0


def test_packed_products_are_exact_at_every_size():
    rng = np.random.default_rng(2)
    for top in (1, 150, 1 << 20, 1 << 40, 1 << 62):
        a, b = rng.integers(-top, top, (7, 5)), rng.integers(-top, top, (13, 5))
        exact = a.astype(object) @ b.astype(object).T
        assert (products(a, b) == np.clip(exact, LONG.min, LONG.max).astype(np.int64)).all()
