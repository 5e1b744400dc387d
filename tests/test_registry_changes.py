"""Registry change rules on small hand-built registries (IDs and e-mails are made up)."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from canopy.operators.registry_changes import ENTITY_KEY, ENTITY_TABLE, apply_registry_changes, validate_registry_changes
from canopy.sources.tables import read_table, schema_of

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _registries(spark):
    nodes = spark.createDataFrame(
        [("n1", "One", None, "esp32", "k1", "active", None, "{}", None, T0, T0),
         ("n2", "Two", None, "esp32", "k2", "active", None, "{}", None, T0, T0)],
        schema_of("nodes"),
    )
    sensors = spark.createDataFrame(
        [("s1", "n1", "A1", "temperature", 1, None, None, "°C", None, None, True, T0, T0)], schema_of("sensors")
    )
    actuators = spark.createDataFrame([], schema_of("actuators"))
    zones = spark.createDataFrame(
        [("A1", "Zone A1", 1, 1, None, None, "{}", None, None, None, None, "active", T0, T0)], schema_of("zones")
    )
    users = spark.createDataFrame(
        [("u_admin", "root", "root@x.example", "admin", True, None, T0, T0),
         ("u_view", "viewer", "view@x.example", "viewer", True, None, T0, T0)],
        schema_of("app_users"),
    )
    return {"node": nodes, "sensor": sensors, "actuator": actuators, "zone": zones, "user": users}


CHANGES = [
    (1, None, "sensor", "s2", "insert", {"node_id": "n9", "sensor_type": "ph"}),
    (2, None, "sensor", "s1", "insert", {"node_id": "n1", "sensor_type": "ph"}),
    (3, None, "sensor", "s3", "insert", {"node_id": "n2", "sensor_type": "ph", "calibration_multiplier": 0}),
    (4, None, "node", "n1", "delete", None),
    (5, None, "node", "n3", "insert", {"name": "Three", "api_key": "k3", "status": "active"}),
    (6, "u_view", "user", "u_view", "update", {"role": "admin"}),
    (7, "u_admin", "user", "u_admin", "deactivate", None),
    (8, "u_view", "user", "u_admin", "delete", None),
    (9, "u_admin", "user", "u_new", "insert", {"username": "new", "email": "view@x.example"}),
    (10, None, "zone", "A1", "delete", None),
    (11, None, "sensor", "s1", "update", {"calibration_offset": None, "pin_number": 300}),
    (12, None, "sensor", "s1", "update", {"pin_number": None}),
    (13, None, "node", "n2", "update", {"name": None, "location": "bench"}),
    (14, None, "sensor", "s3", "delete", None),
    (15, None, "node", "n2", "delete", None),
    (16, None, "user", "ghost", "update", {"email": "a@b.example"}),
]


def _changes(spark):
    rows = [(s, T0 + dt.timedelta(minutes=s), a, e, i, o, None if p is None else json.dumps(p)) for s, a, e, i, o, p in CHANGES]
    return spark.createDataFrame(rows, schema_of("registry_changes"))


def test_outcomes_and_snapshots(spark):
    outcomes, snaps = apply_registry_changes(_changes(spark), _registries(spark))
    got = {r.seq: (r.applied, r.reason) for r in outcomes.collect()}
    assert got == {
        1: (False, "no_parent"), 2: (False, "id_taken"), 3: (True, None), 4: (False, "has_devices"),
        5: (True, None), 6: (False, "not_admin"), 7: (False, "self"), 8: (False, "last_admin"),
        9: (False, "email_taken"), 10: (True, None), 11: (False, "invalid"), 12: (True, None),
        13: (True, None), 14: (True, None), 15: (True, None), 16: (False, "not_found"),
    }
    nodes = {r.node_id: r for r in snaps["node"].collect()}
    assert set(nodes) == {"n1", "n3"} and nodes["n3"].status == "inactive"
    sensors = {r.sensor_id: r for r in snaps["sensor"].collect()}
    assert sensors["s1"].zone_id is None and sensors["s1"].pin_number is None
    assert "s3" not in sensors
    assert snaps["zone"].count() == 0
    assert {r.user_id for r in snaps["user"].collect()} == {"u_admin", "u_view"}


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply all changes one by one to all registry rows."""
    state: dict[tuple[str, str], dict] = {}
    for r in pdf[pdf["kind"] == "row"].itertuples():
        state[(r.entity_type, r.entity_id)] = json.loads(r.record)
    changes = pdf[pdf["kind"] == "change"].sort_values("seq")
    out = []

    def active_admins():
        return [k for k, u in state.items() if k[0] == "user" and u.get("role") == "admin" and u.get("is_active") is not False]

    for c in changes.itertuples():
        et, eid, op = c.entity_type, c.entity_id, c.op
        key = (et, eid)
        try:
            patch = json.loads(c.patch) if isinstance(c.patch, str) else None
        except ValueError:
            patch = None
        patch = patch if isinstance(patch, dict) else {}
        cur = state.get(key)
        reason = None
        if et not in ENTITY_KEY or op not in ("insert", "update", "delete", "activate", "deactivate"):
            reason = "invalid"
        elif op == "insert":
            if cur is not None:
                reason = "id_taken"
            elif et in ("sensor", "actuator") and patch.get("node_id") is not None and ("node", patch["node_id"]) not in state:
                reason = "no_parent"
        elif cur is None:
            reason = "not_found"
        if reason is None and not c.valid:
            reason = "invalid"
        if reason is None and et == "user":
            email = patch.get("email")
            if op in ("insert", "update") and email is not None and any(
                k[0] == "user" and k != key and u.get("email") == email for k, u in state.items()
            ):
                reason = "email_taken"
            actor = state.get(("user", c.actor_id)) if isinstance(c.actor_id, str) else None
            if reason is None and op == "update" and patch.get("role") is not None and patch["role"] != cur.get("role"):
                if actor is None or actor.get("role") != "admin":
                    reason = "not_admin"
            if reason is None and op in ("deactivate", "delete") and c.actor_id == eid:
                reason = "self"
            if reason is None and cur is not None and cur.get("role") == "admin" and cur.get("is_active") is not False:
                losing = op in ("deactivate", "delete") or (op == "update" and (patch.get("role") or "admin") != "admin") or (
                    op == "update" and patch.get("is_active") is False
                )
                if losing and len(active_admins()) <= 1:
                    reason = "last_admin"
        if reason is None and et == "node" and op == "delete":
            if any(k[0] in ("sensor", "actuator") and d.get("node_id") == eid for k, d in state.items()):
                reason = "has_devices"
        if reason is None:
            stamp = c.changed_at
            if op == "insert":
                rec = {ENTITY_KEY[et]: eid}
                rec.update({k: v for k, v in patch.items() if k != ENTITY_KEY[et]})
                if et == "node":
                    rec["status"] = "inactive"
                    rec["node_type"] = "greenhouse" if rec.get("node_type") is None else rec["node_type"]
                    rec["configuration"] = "{}" if rec.get("configuration") is None else rec["configuration"]
                if et in ("sensor", "actuator", "user"):
                    rec["is_active"] = True
                if et == "sensor":
                    if not rec.get("calibration_multiplier"):
                        rec["calibration_multiplier"] = 1
                    if rec.get("calibration_offset") is None:
                        rec["calibration_offset"] = 0
                if et == "actuator":
                    if not rec.get("max_runtime_seconds"):
                        rec["max_runtime_seconds"] = 300
                    rec["current_state"] = False if rec.get("current_state") is None else rec["current_state"]
                if et == "user":
                    rec["role"] = "viewer" if rec.get("role") is None else rec["role"]
                rec["created_at"] = stamp
                rec["updated_at"] = stamp
                state[key] = rec
            elif op == "update":
                clears = et in ("sensor", "zone", "actuator")
                for k, v in patch.items():
                    if k == ENTITY_KEY[et]:
                        continue
                    if v is None and not clears:
                        continue
                    cur[k] = v
                cur["updated_at"] = stamp
            elif op in ("activate", "deactivate"):
                if et == "node":
                    cur["status"] = "active" if op == "activate" else "inactive"
                else:
                    cur["is_active"] = op == "activate"
                cur["updated_at"] = stamp
            else:
                del state[key]
                if et == "zone":
                    for k, d in state.items():
                        if k[0] in ("sensor", "actuator") and d.get("zone_id") == eid:
                            d["zone_id"] = None
        out.append(("change", int(c.seq), reason is None, reason, et, None))
    for (et, _), rec in state.items():
        out.append(("row", None, None, None, et, json.dumps(rec, default=str)))
    return pd.DataFrame(out, columns=["kind", "seq", "applied", "reason", "entity_type", "record"])


MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_running_totals_match_one_by_one(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    changes = read_table(spark, folder, "registry_changes")
    regs = {et: read_table(spark, folder, table) for et, table in ENTITY_TABLE.items()}
    outcomes, snapshots = apply_registry_changes(changes, regs)
    got = {r.seq: (r.applied, r.reason) for r in outcomes.collect()}
    valid = {r.seq: r.valid for r in validate_registry_changes(changes).collect()}
    rows = []
    for et, df in regs.items():
        for rec in df.select(F.col(ENTITY_KEY[et]).alias("id"), F.to_json(F.struct(*df.columns), {"timestampFormat": MICROS}).alias("j")).collect():
            rows.append(dict(kind="row", entity_type=et, entity_id=rec.id, record=rec.j))
    for c in changes.withColumn("changed_at", F.date_format("changed_at", MICROS)).collect():
        rows.append(dict(kind="change", valid=valid[c.seq], **c.asDict()))
    folded = _fold(pd.DataFrame(rows))
    want = {int(r.seq): (bool(r.applied), r.reason) for r in folded.itertuples() if r.kind == "change"}
    assert got == want
    for et, snapshot in snapshots.items():
        records = folded[(folded["kind"] == "row") & (folded["entity_type"] == et)][["record"]]
        plain = spark.createDataFrame(records, "record string").select(F.from_json("record", schema_of(ENTITY_TABLE[et])).alias("r")).select("r.*")
        assert plain.exceptAll(snapshot).isEmpty() and snapshot.exceptAll(plain).isEmpty(), et


def test_zone_made_again_stays_without_its_old_devices(spark):
    rows = [
        (1, T0, None, "zone", "A1", "delete", None),
        (2, T0, None, "zone", "A1", "insert", '{"name": "again"}'),
        (3, T0, None, "sensor", "s4", "insert", '{"node_id": "n2", "sensor_type": "ph", "zone_id": "A1"}'),
        (4, T0, None, "sensor", "s1", "update", '{"node_id": "n2"}'),
        (5, T0, None, "node", "n1", "delete", None),
    ]
    outcomes, snaps = apply_registry_changes(spark.createDataFrame(rows, schema_of("registry_changes")), _registries(spark))
    assert outcomes.where("not applied").isEmpty()
    assert {r.sensor_id: r.zone_id for r in snaps["sensor"].collect()} == {"s1": None, "s4": "A1"}
