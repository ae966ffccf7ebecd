"""Calibration against a plain pooling of adjacent violators on random pairs."""

from __future__ import annotations

import random

import pytest

from callqa.operators.calibration import calibrate


def plain_fit(pairs):
    pools = []
    for x in sorted({x for x, _ in pairs}):
        ys = [y for a, y in pairs if a == x]
        pools.append([sum(ys), len(ys), [x]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            s, n, xs = pools.pop()
            pools[-1] = [pools[-1][0] + s, pools[-1][1] + n, pools[-1][2] + xs]
    points = [(x, s / n) for s, n, xs in pools for x in xs]

    def at(x):
        below, above = [p for p in points if p[0] <= x], [p for p in points if p[0] >= x]
        if not below or not above:
            return (above or below[::-1])[0][1]
        (a, ya), (b, yb) = below[-1], above[0]
        return ya if a == b else ya + (yb - ya) * (x - a) / (b - a)
    return at


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_fit(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(10, 50) / 10, rng.randint(1, 5)) for _ in range(rng.choice([1, 5, 200]))]
    asked = [i / 20 for i in range(0, 120)]
    fit = plain_fit(pairs)
    found = calibrate(spark.createDataFrame([(x,) for x in asked] + [(None,)], "model_score double"),
                      spark.createDataFrame(pairs + [(None, 3), (2.5, None)], "model_score double, human_score int"))
    for x, y in found.collect():
        assert y is None if x is None else y == pytest.approx(fit(x), abs=1e-9)


def test_without_pairs(spark):
    scores = spark.createDataFrame([(3.0, None), (None, 4)], "model_score double, human_score int")
    assert [r.calibrated_score for r in calibrate(scores, scores).collect()] == [None, None]
