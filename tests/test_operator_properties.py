"""Property-based checks of the generic operators on random small inputs."""

from __future__ import annotations

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporium.operators.keys import with_surrogate_key
from emporium.operators.pairs import pair_counts
from emporium.operators.ranking import with_running_totals

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.text("ab ", max_size=3)), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(data=rows, parts=st.integers(1, 6))
def test_keys_are_distinct_and_partition_independent(spark, data, parts):
    df = spark.createDataFrame(data, "s string, i int").dropDuplicates()
    a = {(r.s, r.i): r.k for r in with_surrogate_key(df, "k").collect()}
    b = {(r.s, r.i): r.k for r in with_surrogate_key(df.repartition(parts), "k").collect()}
    assert a == b and len(set(a.values())) == len(a) == len(set(data))


@SETTINGS
@given(values=st.lists(st.integers(0, 5), min_size=1, max_size=60), parts=st.integers(1, 5))
def test_running_totals_equal_cumulative_sums(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: (r.n, r.run) for r in with_running_totals(df, [F.asc("v"), F.asc("id")], {"run": F.col("v")}, "n", parts).collect()}
    ordered = sorted(enumerate(values), key=lambda t: (t[1], t[0]))
    run = 0
    for n, (i, v) in enumerate(ordered, start=1):
        run += v
        assert got[i] == (n, run)


@SETTINGS
@given(
    baskets=st.lists(st.lists(st.integers(0, 8), min_size=1, max_size=7), min_size=1, max_size=25),
    block=st.integers(1, 4),
    support=st.integers(1, 3),
)
def test_pair_counts_equal_brute_force(spark, baskets, block, support):
    inc = [(f"b{i}", f"x{x}") for i, items in enumerate(baskets) for x in items]
    got = {
        (r.item_a, r.item_b): (r.together, r.count_a, r.count_b)
        for r in pair_counts(spark.createDataFrame(inc, "b string, x string"), "b", "x", support, block).collect()
    }
    sets = [sorted({f"x{x}" for x in items}) for items in baskets]
    per_item = Counter(x for s in sets for x in s)
    together = Counter(p for s in sets for p in itertools.combinations(s, 2))
    expected = {p: (n, per_item[p[0]], per_item[p[1]]) for p, n in together.items() if n >= support}
    assert got == expected
