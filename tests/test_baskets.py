"""Items bought together: the same pairs however baskets are dealt."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from streamsight.plans import baskets
from streamsight.schemas import USER_BEHAVIOR


@pytest.mark.parametrize("short_basket", [0, 3, 8, 100])
def test_long_and_short_baskets_count_alike(spark, short_basket):
    """Made-up purchases of 30 users; the first four buy much, some of it twice."""
    chance, owned = random.Random(4), {}
    for user in range(30):
        owned[user] = set(chance.sample(range(40), 25 if user < 4 else chance.randint(1, 6)))
    bought = [(u, i) for u, items in owned.items() for i in items]
    bought += [b for b in bought if b[0] < 4 and b[1] % 3 == 0]
    at = dt.datetime(2026, 3, 2)
    rows = [(n, u, i, 1, "buy", at) for n, (u, i) in enumerate(bought)] + [(9_000 + i, 50, i, 1, "pv", at) for i in range(40)]
    expected = {}
    buyers = {i: {u for u in owned if i in owned[u]} for i in range(40)}
    for a in range(40):
        for b in range(a + 1, 40):
            if len(both := buyers[a] & buyers[b]) > 1:
                expected[a, b] = (len(buyers[a]), len(buyers[b]), len(both), round(len(both) * 30 / len(buyers[a]) / len(buyers[b]), 9))
    found = baskets.items_bought_together_of(spark.createDataFrame(rows, USER_BEHAVIOR), short_basket).collect()
    assert len(found) == len(expected)
    assert {(r[0], r[1]): (r[2], r[3], r[4], round(r[5], 9)) for r in found} == expected
