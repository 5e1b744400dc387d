import datetime as dt
import os

import pytest

from canopy.plans import ops_jobs as J
from canopy.sources.tables import schema_of
from tests.oracle import assert_same, duck

CASES = [
    (J.run_actuator_runtime_today, J.ACTUATOR_RUNTIME_TODAY_SQL),
    (J.run_actuator_recent_events, J.ACTUATOR_RECENT_EVENTS_SQL),
    (J.run_actuator_safety_audit, J.ACTUATOR_SAFETY_AUDIT_SQL),
    (J.run_control_recommendations, J.CONTROL_RECOMMENDATIONS_SQL),
    (J.run_api_usage_daily, J.API_USAGE_DAILY_SQL),
    (J.run_api_traffic, J.API_TRAFFIC_SQL),
    (J.run_rate_limit_audit, J.RATE_LIMIT_AUDIT_SQL),
    (J.run_user_sessions, J.USER_SESSIONS_SQL),
    (J.run_actuator_state_timeline, J.ACTUATOR_STATE_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ops_match_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-7)


def _brute_throttle(rows, interval_us):
    kept, last = [], {}
    for key, t, log_id in sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2])):
        if key not in last or t >= last[key] + interval_us:
            kept.append(log_id)
            last[key] = t
    return sorted(kept)


def test_throttle_matches_sequential_rule(spark, sf001):
    from canopy.operators.api import throttle_alerts
    from canopy.sources.tables import read_table

    logs = read_table(spark, sf001, "api_logs")
    got = sorted(r.log_id for r in throttle_alerts(logs, 60).collect())
    errs = logs.where("status_code >= 400 and timestamp is not null").collect()
    rows = [(r.node_id, int(r.timestamp.timestamp() * 1e6), r.log_id) for r in errs]
    assert got == _brute_throttle(rows, 60_000_000)


def test_throttle_hand_case_across_midnight(spark):
    from canopy.operators.api import throttle_events

    base = dt.datetime(2026, 3, 5, 23, 59, 0, tzinfo=dt.timezone.utc)
    offsets = [0, 40, 60, 100, 130]
    rows = [(f"l{i}", "n1", base + dt.timedelta(seconds=s), 500) for i, s in enumerate(offsets)]
    rows.append(("m0", None, base, 500))
    df = spark.createDataFrame(rows, "log_id string, node_id string, timestamp timestamp, status_code int")
    kept = sorted(r.log_id for r in throttle_events(df, "node_id", "timestamp", "log_id", 60).collect())
    assert kept == ["l0", "l2", "l4", "m0"]


def test_rate_limit_hand_case(spark):
    from canopy.operators.api import rate_limit_audit

    base = dt.datetime(2026, 3, 5, 10, 59, 0, tzinfo=dt.timezone.utc)
    rows = [
        (f"r{i}", base + dt.timedelta(seconds=s), "n1", None, "/api/x", "GET", 200, 5, 0, 0, None, None, None)
        for i, s in enumerate([0, 30, 59, 60, 120])
    ]
    df = spark.createDataFrame(rows, schema_of("api_logs"))
    out = {r.log_id: r for r in rate_limit_audit(df, limit=2, window_seconds=60).collect()}
    assert [out[f"r{i}"].current for i in range(5)] == [1, 2, 3, 3, 1]
    assert [out[f"r{i}"].allowed for i in range(5)] == [True, True, False, False, True]


def test_access_audit_uses_stored_grants(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)
    store = lambda name, rows: spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{tmp_path}/{name}.parquet")
    request = lambda i, user, method, path: (i, day(5), None, user, f"/api/v1/{path}", method, 200, 5, 0, 0, None, None, None)
    store("api_logs", [
        request("granted", "v", "PUT", "nodes/n1"), request("expired", "v", "GET", "nodes/n2"), request("renewed", "v", "GET", "nodes/n3"),
        request("default", "v", "GET", "nodes/n4"), request("manager", "m", "GET", "nodes/n1"), request("admin", "a", "DELETE", "nodes/n1"),
    ])
    store("app_users", [(u, u, None, role, True, None, None, None) for u, role in (("v", "viewer"), ("m", "manager"), ("a", "admin"))])
    decisions = lambda **params: {r.log_id: (r.allowed, r.basis) for r in J.run_audit_access(spark, str(tmp_path), **params).collect()}
    assert decisions()["granted"] == (False, "role_default")
    store("permissions", [
        ("p1", "v", "nodes", "n1", ["update"], None, day(1), None), ("p2", "v", "nodes", "n2", ["read"], None, day(1), day(4)),
        ("p3", "v", "nodes", "n3", ["read"], None, day(1), day(2)), ("p4", "v", "nodes", "n3", ["read"], None, day(3), day(9)),
    ])
    expected = {
        "granted": (True, "grant"), "expired": (False, "expired_grant"), "renewed": (True, "grant"),
        "default": (True, "role_default"), "manager": (True, "role_default"), "admin": (True, "admin"),
    }
    assert decisions() == expected
    low = dict.fromkeys(["granted", "expired", "renewed", "default"], (False, "role_rank"))
    assert decisions(required_role="manager") == expected | low
