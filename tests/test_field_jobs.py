import datetime as dt
import json
import os

import pytest

from canopy.operators import access


def test_longest_pattern_decides_and_only_stars_are_wild(spark):
    rules = [("1", "n", "/a/*", 1), ("2", "n", "/a/b_*", 9), ("3", "n", r"/a/%\d", 1), ("4", "n", "*", 1), ("0", "n", "/z/*", 5)]
    limits = spark.createDataFrame([(*r, True) for r in rules], "limit_id string, node_id string, endpoint string, requests_per_minute int, is_active boolean")
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    paths = ["/a/x", "/a/bc", "/a/b_c", r"/a/%\d", "/A/x", "/a/y\nz"]
    logs = spark.createDataFrame([(str(i), "n", p, t) for i, p in enumerate(paths)], "log_id string, node_id string, endpoint string, timestamp timestamp")
    got = {r.limit_id: (r.requests, r.denied, r.peak) for r in access.endpoint_limit_usage(limits, logs).collect()}
    assert got == {"0": (0, 0, 0), "1": (3, 3, 3), "2": (1, 0, 1), "3": (1, 0, 1), "4": (1, 0, 1)}
