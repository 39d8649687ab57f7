"""Latency and data-quality operators equal their reference SQL."""

import pytest

from carelog.operators import latency, quality
from carelog.plans import checks as jobs
from tests.conftest import data_root
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    ("latency_summary", latency.LATENCY_SUMMARY_SQL),
    ("latency_side_by_side", latency.LATENCY_SIDE_BY_SIDE_SQL),
    ("latency_winner", latency.LATENCY_WINNER_SQL),
    ("latency_sample_counts", latency.LATENCY_SAMPLE_COUNTS_SQL),
    ("check_primary_key", quality.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_keys", quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_not_null", quality.CHECK_NOT_NULL_SQL),
    ("check_max_length", quality.CHECK_MAX_LENGTH_SQL),
    ("find_repeated_activity_rows", quality.FIND_REPEATED_ACTIVITY_ROWS_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, copy, name, sql):
    root = data_root(copy)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_error(spark, copy):
    root = data_root(copy)
    got = {(r.query, r.engine): r for r in jobs.approx_latency_percentiles(spark, root).collect()}
    values = {}
    for q, e, s in duck_rows(root, "SELECT query, engine, seconds FROM latency_samples "
                                   "WHERE seconds IS NOT NULL"):
        values.setdefault((q, e), []).append(s)
    assert set(got) == set(values)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        for q, v in ((0.5, got[key].median_s), (0.9, got[key].p90_s)):
            assert v in xs
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            exact = 1 + q * (n - 1)
            slack = max(1.0, 0.01 * n)
            assert lo <= exact + slack and hi >= exact - slack
