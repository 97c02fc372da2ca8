"""Category patterns against every pattern of small made-up purchase histories."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

from emporium.plans.category_patterns import next_category_patterns


def _follows(history: dict[int, set[str]], pattern: tuple[str, ...]) -> bool:
    at = 0
    for day in sorted(history):
        if at < len(pattern) and pattern[at] in history[day]:
            at += 1
    return at == len(pattern)


def test_patterns_equal_all_lists_of_categories(spark):
    draw = random.Random(5)
    persons = {f"p{i}": {day: set(draw.sample("abc", draw.randint(1, 2))) for day in draw.sample(range(9), draw.randint(1, 4))} for i in range(25)}
    rows = [(p, dt.datetime(2018, 1, 1 + day), c) for p, history in persons.items() for day, found in history.items() for c in found]
    purchases = spark.createDataFrame(rows, "customer_unique_id string, bought_at timestamp_ntz, category string")
    got = {tuple(r.pattern): (r.persons, round(r.next_share, 9)) for r in next_category_patterns(purchases, min_persons=4).collect()}

    count = lambda pattern: sum(_follows(history, pattern) for history in persons.values())
    patterns = [p for n in (2, 3, 4) for p in product("abc", repeat=n) if count(p) >= 4]
    assert got == {p: (count(p), round(count(p) / count(p[:-1]), 9)) for p in patterns}
    assert max(map(len, got)) > 2


def test_no_purchases_give_no_patterns(spark):
    purchases = spark.createDataFrame([], "customer_unique_id string, bought_at timestamp_ntz, category string")
    assert next_category_patterns(purchases).count() == 0
