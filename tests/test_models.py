import os

import numpy as np
import pytest
from tests.oracle import assert_same, duck


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s, y = np.asarray(scores)[order], np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_run_sql_matches(spark, sf001):
    from canopy.plans.sql_jobs import RUN_SQL_SQL, run_sql

    assert_same(run_sql(spark, sf001), duck(sf001), RUN_SQL_SQL, rel=1e-9)
    custom = run_sql(spark, sf001, "SELECT count(*) AS n FROM hourly_sensor_stats WHERE data_points > :k", {"k": 1})
    assert custom.collect()[0].n > 0
