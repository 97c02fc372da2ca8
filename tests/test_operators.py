"""Generic operators checked against brute-force answers on small built inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from emporium.operators.keys import merge_keys, with_surrogate_key
from emporium.operators.pairs import pair_counts
from emporium.operators.profiling import table_profile, value_counts
from emporium.operators.ranking import top_k_per_group, with_running_totals
from emporium.operators.sketches import column_cardinality, heavy_hitters


def _rows_with_nulls(spark):
    data = [("a", 1, None), ("a", 1, 2.5), (None, None, None), ("b", 2, 2.5), ("B", 2, 2.5), ("b ", 2, 2.5)]
    return spark.createDataFrame(data, "s string, i int, d double")


def test_surrogate_keys_distinct_and_stable_under_repartitioning(spark):
    df = _rows_with_nulls(spark)
    keyed = [with_surrogate_key(df.repartition(n), "k").collect() for n in (1, 3, 7)]
    as_maps = [{(r.s, r.i, r.d): r.k for r in rows} for rows in keyed]
    assert as_maps[0] == as_maps[1] == as_maps[2]
    keys = list(as_maps[0].values())
    assert len(keys) == len(set(keys)) == df.count() and None not in keys


def test_merge_keys_keeps_existing_and_adds_larger(spark):
    base = spark.createDataFrame([("a", 1, None), (None, None, None)], "s string, i int, d double")
    existing = with_surrogate_key(base, "k")
    before = {(r.s, r.i, r.d): r.k for r in existing.collect()}
    merged = merge_keys(existing, _rows_with_nulls(spark), "k").collect()
    after = {(r.s, r.i, r.d): r.k for r in merged}
    assert len(merged) == len(after) == 6
    for row, key in before.items():
        assert after[row] == key
    new_keys = [k for row, k in after.items() if row not in before]
    assert min(new_keys) > max(before.values()) and len(set(after.values())) == 6


def test_running_totals_match_brute_force(spark):
    random.seed(7)
    data = [(f"s{i:03d}", random.choice([1, 2, 2, 3, 10, 10, 10])) for i in range(300)]
    df = spark.createDataFrame(data, "id string, v int")
    order = [F.desc("v"), F.asc("id")]
    got = {r.id: (r.pos, r.run) for r in with_running_totals(df, order, {"run": F.col("v")}, "pos", partitions=5).collect()}
    expected = sorted(data, key=lambda t: (-t[1], t[0]))
    run = 0
    for pos, (i, v) in enumerate(expected, start=1):
        run += v
        assert got[i] == (pos, run)


def test_top_k_per_group_with_a_hot_group(spark):
    random.seed(3)
    data = [("hot", f"p{i}", random.randint(0, 50)) for i in range(2000)]
    data += [("cold", f"q{i}", random.randint(0, 50)) for i in range(5)]
    df = spark.createDataFrame(data, "g string, item string, v int")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("item")], 3, salt_cols=["item"], salts=16)
    got = sorted((r.g, r.rank, r.item) for r in got.collect())
    expected = []
    for g in ("cold", "hot"):
        ranked = sorted((t for t in data if t[0] == g), key=lambda t: (-t[2], t[1]))[:3]
        expected += [(g, i + 1, t[1]) for i, t in enumerate(ranked)]
    assert got == sorted(expected)


def test_pair_counts_match_brute_force_with_split_baskets(spark):
    random.seed(11)
    baskets = {f"o{b}": random.sample(range(40), random.randint(1, 6)) for b in range(300)}
    baskets["giant"] = list(range(40))  # one basket far larger than the block size
    inc = [(b, f"i{x:02d}") for b, items in baskets.items() for x in items]
    inc += inc[:50]  # repeated lines of the same item
    df = spark.createDataFrame(inc, "basket string, item string")
    got = {(r.item_a, r.item_b): (r.together, r.count_a, r.count_b) for r in pair_counts(df, "basket", "item", 2, block=4).collect()}
    per_item = Counter(x for items in baskets.values() for x in {f"i{y:02d}" for y in items})
    together = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted({f"i{y:02d}" for y in items}), 2):
            together[(a, b)] += 1
    expected = {p: (n, per_item[p[0]], per_item[p[1]]) for p, n in together.items() if n >= 2}
    assert got == expected


def test_value_counts_and_profile(spark):
    df = _rows_with_nulls(spark)
    assert [tuple(r) for r in value_counts(df, "s").collect()] == [("a", 2), ("B", 1), ("b", 1), ("b ", 1)]
    prof = [tuple(r) for r in table_profile(df).collect()]
    assert prof == [(1, "s", "string", 5, 6), (2, "i", "int", 5, 6), (3, "d", "double", 4, 6)]


def test_column_cardinality_within_bounds(spark):
    data = [(i % 1000, f"x{i % 37}", None) for i in range(20000)]
    df = spark.createDataFrame(data, "a int, b string, c string")
    got = {(r.table_name, r.column_name): r.approx_distinct for r in column_cardinality({"t": df}).collect()}
    assert abs(got[("t", "a")] - 1000) <= 50
    assert abs(got[("t", "b")] - 37) <= 2
    assert got[("t", "c")] == 0


def test_heavy_hitters_exact_threshold(spark):
    data = [("hot",)] * 300 + [("warm",)] * 10 + [(f"k{i}",) for i in range(690)]
    df = spark.createDataFrame(data, "seller_id string")
    got = {r.seller_id: r.approx_lines for r in heavy_hitters(df, "seller_id", 0.01).collect()}
    assert got == {"hot": 300, "warm": 10}
