"""Distributed exact quantiles equal numpy's linear interpolation, hot groups included."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from carelog.operators.quantiles import exact_quantiles


def check(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"],
                                           buckets=buckets).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g].n == len(xs)
        assert abs(got[g].p50 - float(np.percentile(xs, 50))) <= 1e-9 * max(1.0, abs(max(xs)))
        assert abs(got[g].p90 - float(np.percentile(xs, 90))) <= 1e-9 * max(1.0, abs(max(xs)))


def test_hot_group_with_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    hot = [("hot", float(x)) for x in rng.exponential(1.0, 20000).round(3)]
    rows = hot + [("one", 2.5), ("two", 1.0), ("two", 3.0), ("null", None)] + \
        [("ties", 1.0)] * 50 + [("ties", 2.0)] * 3
    check(spark, rows, buckets=16)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float),
                                    st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=60))
def test_matches_numpy(spark, rows):
    check(spark, rows, buckets=4)


def test_no_join_on_the_group_alone(spark):
    df = spark.createDataFrame([("hot", float(k)) for k in range(5000)], "g string, v double")
    found = exact_quantiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("_b#" in line for line in joins)
