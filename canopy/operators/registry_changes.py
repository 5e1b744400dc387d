"""Validation and application of requested registry changes.

Validation is a per-row check. Application is ordered: whether a change applies
may depend on any earlier one, through its own entity, its parent node, a node's
devices, an e-mail address, its actor's role or the number of active admins. All
of these are counts of who holds something just before the change, so they come
from running totals by ``seq`` and no group of entities meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from canopy.session import shared_dir
from canopy.sources.tables import schema_of

ENTITY_TABLE = {"node": "nodes", "sensor": "sensors", "actuator": "actuators", "zone": "zones", "user": "app_users"}
ENTITY_KEY = {"node": "node_id", "sensor": "sensor_id", "actuator": "actuator_id", "zone": "zone_id", "user": "user_id"}

# Fields an insert must carry (non-null).
REQUIRED_ON_INSERT = {
    "node": ["name", "api_key"],
    "sensor": ["sensor_type"],
    "actuator": ["actuator_type"],
    "user": ["username", "email"],
}
# Fields that must hold one of a fixed set of values.
ENUM_FIELDS = {
    "node": {},
    "sensor": {},
    "actuator": {},
    "user": {},
}
NUMERIC_FIELDS = [
    "pin_number", "row_number", "column_number", "calibration_offset", "calibration_multiplier",
    "min_value", "max_value", "max_runtime_seconds", "target_temperature", "target_humidity",
    "target_soil_moisture",
]
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
NUMERIC_VARIANTS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _has(v: Column, name: str) -> Column:
    raw = F.try_variant_get(v, f"$.{name}", "variant")
    return raw.isNotNull() & ~F.is_variant_null(raw)


def validate_registry_changes(changes: DataFrame) -> DataFrame:
    """Every constraint violation of each change, as sorted distinct codes."""
    v = F.try_parse_json("patch")
    obj = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    d = changes.withColumns({"_v": v, "_obj": F.coalesce(obj, F.lit(False))})
    et, op, pv = F.col("entity_type"), F.col("op"), F.col("_v")
    writes = op.isin("insert", "update")
    checks = [F.when(writes & ~F.col("_obj"), F.lit("bad_json"))]
    for entity, fields in REQUIRED_ON_INSERT.items():
        for f in fields:
            checks.append(
                F.when((et == entity) & (op == "insert") & F.col("_obj") & ~_has(pv, f), F.lit(f"missing:{f}"))
            )
    for entity, enums in ENUM_FIELDS.items():
        for f, allowed in enums.items():
            val = F.try_variant_get(pv, f"$.{f}", "string")
            checks.append(
                F.when(
                    (et == entity) & writes & F.col("_obj") & _has(pv, f) & (val.isNull() | ~val.isin(allowed)),
                    F.lit(f"bad_enum:{f}"),
                )
            )
    for f in NUMERIC_FIELDS:
        raw = F.try_variant_get(pv, f"$.{f}", "variant")
        checks.append(
            F.when(writes & F.col("_obj") & _has(pv, f) & ~F.schema_of_variant(raw).rlike(NUMERIC_VARIANTS), F.lit("bad_number"))
        )
    num = lambda f: F.try_variant_get(pv, f"$.{f}", "double")
    checks.append(F.when(writes & F.col("_obj") & ((num("pin_number") < 0) | (num("pin_number") > 255)), F.lit("bad_pin")))
    for f in ("row_number", "column_number"):
        checks.append(F.when(writes & F.col("_obj") & ((num(f) < 1) | (num(f) > 3)), F.lit("bad_grid")))
    email = F.try_variant_get(pv, "$.email", "string")
    checks.append(
        F.when(writes & F.col("_obj") & _has(pv, "email") & (email.isNull() | ~email.rlike(EMAIL_PATTERN)), F.lit("bad_email"))
    )
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return d.select("seq", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


# Values of an insert's absent fields; for the multiplier and the runtime, 0 counts as absent.
INSERT_DEFAULTS = {
    ("node", "node_type"): "greenhouse", ("node", "configuration"): "{}",
    ("sensor", "calibration_multiplier"): 1, ("sensor", "calibration_offset"): 0,
    ("actuator", "max_runtime_seconds"): 300, ("actuator", "current_state"): False,
    ("user", "role"): "viewer",
}
OPS = ["insert", "update", "delete", "activate", "deactivate"]
# Entities whose fields an explicit null in an update clears.
CLEARED_BY_NULL = ["sensor", "actuator", "zone"]
# Changes are counted in slices of this many sequence numbers, so a busy key is spread over tasks.
SLICE = 50_000


def _stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def _holds(et: Column, eid: Column, there: Column, node: Column, email: Column, role: Column, active: Column) -> Column:
    """What an entity in a given state counts as, one text for each thing a later change may ask about."""
    admin = (et == "user") & (role == "admin")
    texts = F.array(
        F.when(et == "node", F.concat(F.lit("node "), eid)),
        F.when(et.isin("sensor", "actuator"), F.concat(F.lit("device of "), node)),
        F.when(et == "user", F.concat(F.lit("email "), email)),
        F.when(admin, F.concat(F.lit("admin "), eid)),
        F.when(admin & F.coalesce(active, F.lit(True)), F.lit("active admin")),
    )
    return F.when(there, F.array_compact(texts)).otherwise(F.array().cast("array<string>"))


def _requests(changes: DataFrame, registries: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Each change with its entity's stored state and its questions; and the stored count for each question."""
    states = None
    for et, df in registries.items():
        field = lambda name, kind: (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(f"old_{name}")
        rows = df.select(
            F.lit(et).alias("entity_type"), F.col(ENTITY_KEY[et]).alias("entity_id"), F.lit(True).alias("stored"),
            field("node_id", "string"), field("email", "string"), field("role", "string"), field("is_active", "boolean"),
        )
        states = rows if states is None else states.unionByName(rows)
    et, op, eid = F.col("entity_type"), F.col("op"), F.col("entity_id")
    text = lambda name: F.get_json_object("patch", f"$.{name}")
    rows = changes.join(validate_registry_changes(changes).select("seq", "valid"), "seq").withColumns({
        "node_id": text("node_id"), "email": text("email"), "role": text("role"), "is_active": text("is_active").cast("boolean"),
        "sets_node": F.coalesce(F.array_contains(F.json_object_keys("patch"), "node_id"), F.lit(False)),
    })
    user, writes = et == "user", op.isin("insert", "update")
    ask = lambda when, name, key: F.when(when, F.struct(F.lit(name).alias("name"), key.alias("key")))
    asks = F.array_compact(F.array(
        ask(et.isin("sensor", "actuator") & (op == "insert") & F.col("node_id").isNotNull(), "parent", F.concat(F.lit("node "), "node_id")),
        ask((et == "node") & (op == "delete"), "devices", F.concat(F.lit("device of "), eid)),
        ask(user & writes & F.col("email").isNotNull(), "email", F.concat(F.lit("email "), "email")),
        ask(user & (op == "update") & F.col("role").isNotNull() & F.col("actor_id").isNotNull(), "actor", F.concat(F.lit("admin "), "actor_id")),
        ask(user & (op != "insert"), "admins", F.lit("active admin")),
    ))
    rows = _stored(rows.withColumn("asks", asks).join(states, ["entity_type", "entity_id"], "left"))
    keys = rows.select(F.explode("asks.key").alias("key")).distinct()
    old = [F.col(f"old_{name}") for name in ("node_id", "email", "role", "is_active")]
    held = states.select(F.explode(_holds(et, eid, F.lit(True), *old)).alias("key"))
    return rows, _stored(held.join(keys, "key", "left_semi").groupBy("key").agg(F.count("*").alias("at_first")))


def _judged(rows: DataFrame, at_first: DataFrame) -> DataFrame:
    """``(seq, reason, settled)``: each change's reason if all earlier ones have the ``reason`` that ``rows`` gives.

    ``settled`` tells that the reason is the given one.
    """
    et, op, done = F.col("entity_type"), F.col("op"), F.col("reason").isNull()
    own = Window.partitionBy("entity_type", "entity_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    insert, update = op == "insert", op == "update"
    given = lambda name: F.when(update & F.col(name).isNotNull(), F.struct(name))
    sets = {  # the value that an applied change gives a field, in a struct since it may be null
        "node_id": F.when(insert | update & F.col("sets_node"), F.struct("node_id")),
        "email": F.when(insert, F.struct("email")).otherwise(given("email")),
        "role": F.when(insert, F.struct(F.coalesce("role", F.lit("viewer")).alias("role"))).otherwise(given("role")),
        "is_active": F.when(op.isin("insert", "activate", "deactivate"), F.struct((op != "deactivate").alias("is_active"))).otherwise(given("is_active")),
    }
    # An insert refused since the ID is taken also shows that the entity exists, and likewise for deletes.
    there = F.when(insert & (done | (F.col("reason") == "id_taken")), True).when((op == "delete") & (done | (F.col("reason") == "not_found")), False)
    rows = rows.withColumns({f"set_{name}": F.when(done, value) for name, value in sets.items()} | {"shows": there})
    before = {"was_there": F.coalesce(F.last("shows", True).over(own), "stored", F.lit(False))}
    for name in sets:
        last = F.last(f"set_{name}", True).over(own)
        before[f"was_{name}"] = F.when(last.isNull(), F.col(f"old_{name}")).otherwise(last[name])
    rows = rows.withColumns(before)
    state = [F.col(f"was_{name}") for name in sets]
    after = [F.when(F.col(f"set_{name}").isNull(), F.col(f"was_{name}")).otherwise(F.col(f"set_{name}")[name]) for name in sets]
    held = _holds(et, F.col("entity_id"), F.col("was_there"), *state)
    holds = F.when(done, _holds(et, F.col("entity_id"), op != "delete", *after)).otherwise(held)
    rows = rows.withColumns({"held": held, "holds": holds})

    # Count, for each question, who holds its key just before the change.
    step = lambda keys, n: F.transform(keys, lambda k: F.struct(F.lit(None).cast("string").alias("name"), k.alias("key"), F.lit(n).alias("n")))
    asked = F.transform("asks", lambda a: F.struct(a["name"].alias("name"), a["key"].alias("key"), F.lit(0).alias("n")))
    lost, won = F.array_except("held", "holds"), F.array_except("holds", "held")
    events = rows.select("seq", F.floor(F.col("seq") / SLICE).alias("slice"), F.inline(F.concat(asked, step(lost, -1), step(won, 1))))
    slices = events.groupBy("key", "slice").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("key", "slice", F.sum("n").over(earlier).alias("at_slice"))
    within = Window.partitionBy("key", "slice").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("n", F.coalesce(F.sum("n").over(within), F.lit(0))).where("name is not null")
    events = events.join(slices, ["key", "slice"]).join(at_first, "key", "left")
    count = F.col("n") + F.coalesce("at_slice", F.lit(0)) + F.coalesce("at_first", F.lit(0))
    answers = events.groupBy("seq").agg(F.map_from_entries(F.collect_list(F.struct("name", count))).alias("counts"))

    rows = rows.join(answers, "seq", "left")
    n = lambda name: F.coalesce(F.col("counts")[name], F.lit(0))
    user, same_mail = et == "user", F.coalesce(F.col("was_there") & (F.col("was_email") == F.col("email")), F.lit(False))
    loses = op.isin("deactivate", "delete") | update & ((F.col("role") != "admin") | ~F.col("is_active"))
    checks = [
        (~F.coalesce(et.isin(*ENTITY_KEY) & op.isin(*OPS), F.lit(False)), "invalid"),
        (insert & F.col("was_there"), "id_taken"),
        (insert & et.isin("sensor", "actuator") & F.col("node_id").isNotNull() & (n("parent") == 0), "no_parent"),
        (~insert & ~F.col("was_there"), "not_found"),
        (~F.col("valid"), "invalid"),
        (user & op.isin("insert", "update") & F.col("email").isNotNull() & (n("email") > same_mail.cast("int")), "email_taken"),
        (user & update & F.col("role").isNotNull() & ~F.col("role").eqNullSafe(F.col("was_role")) & (n("actor") == 0), "not_admin"),
        (user & op.isin("deactivate", "delete") & (F.col("actor_id") == F.col("entity_id")), "self"),
        (user & loses & F.array_contains("held", "active admin") & (n("admins") <= 1), "last_admin"),
        ((et == "node") & (op == "delete") & (n("devices") > 0), "has_devices"),
    ]
    reason = F.coalesce(*[F.when(test, F.lit(name)) for test, name in checks])
    return rows.select("seq", reason.alias("reason"), reason.eqNullSafe(F.col("reason")).alias("settled"))


def change_outcomes(changes: DataFrame, registries: dict[str, DataFrame]) -> DataFrame:
    """``changes`` with ``reason``, null for those that apply when all are tried in ``seq`` order.

    ``registries`` maps entity type (node, sensor, actuator, zone, user) to its
    current snapshot. All changes are judged at once under a guess of which ones
    apply, then again under the outcome, until nothing changes. A change depends
    on earlier ones only, so each pass settles at least the first open one, and in
    practice all but those at the end of a chain of refusals.
    """
    rows, at_first = _requests(changes, registries)
    guess = rows.select("seq", F.when(~F.col("valid"), F.lit("invalid")).alias("reason"))
    while True:
        judged = _stored(_judged(rows.join(guess, "seq"), at_first))
        guess = judged.select("seq", "reason")
        if judged.where("not settled").isEmpty():
            return changes.join(guess, "seq")


def _written(et: str, name: str, kind: str) -> tuple[Column, Column]:
    """Whether an applied change writes a column of its registry, and the value it writes."""
    op, value, at = F.col("op"), F.col("p")[name], F.col("changed_at")
    insert, switch = op == "insert", op.isin("activate", "deactivate")
    if name == "updated_at":
        return F.lit(True), at
    if name == ENTITY_KEY[et]:
        return insert, F.col("entity_id")
    present = F.coalesce(F.array_contains(F.json_object_keys("patch"), name), F.lit(False))
    writes = insert | (op == "update") & present & (F.lit(et in CLEARED_BY_NULL) | value.isNotNull())
    if name == "created_at":
        return writes, F.when(insert, at).otherwise(value)
    if et == "node" and name == "status":
        return writes | switch, F.when(insert | (op == "deactivate"), "inactive").when(op == "activate", "active").otherwise(value)
    if name == "is_active":
        return writes | switch, F.when(insert | switch, op != "deactivate").otherwise(value)
    if (et, name) in INSERT_DEFAULTS:
        default = F.lit(INSERT_DEFAULTS[et, name]).cast(kind)
        empty = value.isNull() | (value == 0) if name in ("calibration_multiplier", "max_runtime_seconds") else value.isNull()
        return writes, F.when(insert & empty, default).otherwise(value)
    return writes, value


def _snapshot(et: str, registry: DataFrame, applied: DataFrame) -> DataFrame:
    """A registry after its applied changes; ``zone_seq`` is the change that set a row's zone, 0 for none."""
    fields = {f.name: f.dataType.simpleString() for f in schema_of(ENTITY_TABLE[et]) if f.name in registry.columns}
    rows = applied.where(F.col("entity_type") == et).withColumn("p", F.from_json("patch", schema_of(ENTITY_TABLE[et])))
    last = [F.max_by("op", "seq").alias("last_op")]
    for name, kind in fields.items():
        writes, value = _written(et, name, kind)
        last.append(F.max_by(F.struct(value.cast(kind).alias("v")), F.when(writes, F.col("seq"))).alias(f"new_{name}"))
        if name == "zone_id":
            last.append(F.max(F.when(writes, F.col("seq"))).alias("zone_seq"))
    news = rows.groupBy(F.col("entity_id").alias("changed_id")).agg(*last)
    both = registry.join(news, F.col(ENTITY_KEY[et]) == F.col("changed_id"), "full").where("last_op is null or last_op <> 'delete'")
    kept = [F.when(F.col(f"new_{c}").isNull(), F.col(c)).otherwise(F.col(f"new_{c}")["v"]).alias(c) if c in fields else F.col(c) for c in registry.columns]
    return both.select(*kept, *(["zone_seq"] if et in ("sensor", "actuator") else []))


def apply_registry_changes(changes: DataFrame, registries: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Outcome per change, and the registry snapshots after all applied changes.

    Rows that no change names stay as they are, but devices lose a zone that was
    deleted after they were put there, even if it was created again since.
    """
    judged = _stored(change_outcomes(changes, registries))
    applied = judged.where("reason is null")
    gone = applied.where("entity_type = 'zone' and op = 'delete'").groupBy(F.col("entity_id").alias("gone_id")).agg(F.max("seq").alias("gone_seq"))
    snapshots = {}
    for et, registry in registries.items():
        rows = _snapshot(et, registry, applied)
        if et in ("sensor", "actuator"):
            rows = rows.join(gone, F.col("zone_id") == F.col("gone_id"), "left")
            left = F.col("gone_seq").isNotNull() & (F.col("zone_seq").isNull() | (F.col("gone_seq") > F.col("zone_seq")))
            rows = rows.withColumn("zone_id", F.when(~left, F.col("zone_id"))).select(*registry.columns)
        snapshots[et] = rows
    outcomes = judged.select("seq", "entity_type", "entity_id", "op", F.col("reason").isNull().alias("applied"), "reason")
    return outcomes, snapshots
