"""Registry listings and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.sequence import with_position


def list_sensors(
    sensors: DataFrame,
    node_id: str | None = None,
    zone_id: str | None = None,
    sensor_type: str | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Sensors in registry order (node, zone, type, pin, ID; nulls last) with positions.

    Listing under a node includes inactive sensors.
    """
    rows = sensors
    for name, value in (("node_id", node_id), ("zone_id", zone_id), ("sensor_type", sensor_type)):
        if value is not None:
            rows = rows.where(F.col(name) == value)
    if active_only and node_id is None:
        rows = rows.where(F.col("is_active"))
    rows = rows.select("sensor_id", "node_id", "zone_id", "sensor_type", "pin_number", "is_active")
    order = [
        F.col(c).asc_nulls_last()
        for c in ("node_id", "zone_id", "sensor_type", "pin_number", "sensor_id")
    ]
    return with_position(rows, order).select(
        "position", "sensor_id", "node_id", "zone_id", "sensor_type", "pin_number", "is_active"
    )


def _match(columns: list[str], search: str, mode: str):
    if mode not in ("like", "contains", "exact"):
        raise ValueError("mode must be like, contains or exact")
    needle = F.lower(F.lit(search))
    conds = []
    for c in columns:
        value = F.lower(F.col(c))
        if mode == "like":
            pattern = F.replace(needle, F.lit("\\"), F.lit("\\\\"))  # a backslash stands for itself
            conds.append(F.like(value, F.concat(F.lit("%"), pattern, F.lit("%"))))
        elif mode == "contains":
            conds.append(F.contains(value, needle))
        else:
            conds.append(value == needle)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def search_nodes(
    nodes: DataFrame, search: str = "tunnel", mode: str = "like", status: str | None = None
) -> DataFrame:
    """Nodes whose name or location matches ``search`` ignoring case."""
    rows = nodes.where(_match(["name", "location"], search, mode))
    if status is not None:
        rows = rows.where(F.col("status") == status)
    return rows.select("node_id", "name", "location", "status")


def search_users(
    users: DataFrame,
    search: str = "ana",
    mode: str = "like",
    role: str | None = None,
    is_active: bool | None = None,
) -> DataFrame:
    """Users whose username or email matches ``search`` ignoring case."""
    rows = users.where(_match(["username", "email"], search, mode))
    if role is not None:
        rows = rows.where(F.col("role") == role)
    if is_active is not None:
        rows = rows.where(F.col("is_active") == F.lit(is_active))
    return rows.select("user_id", "username", "email", "role", "is_active")


def _page(rows: DataFrame, order: list, page: int, size: int) -> DataFrame:
    """One page of ``rows`` with the number of rows and of pages; only rows up to the page's end are sorted out."""
    if page < 1 or not 1 <= size <= 100:
        raise ValueError("page must be at least 1 and size between 1 and 100")
    total = rows.agg(F.count("*").alias("total"))
    total = total.withColumn("pages", F.ceil(F.col("total") / size).cast("bigint"))
    return rows.orderBy(*order).offset((page - 1) * size).limit(size).join(F.broadcast(total))


def _equal(rows: DataFrame, **filters) -> DataFrame:
    """Rows that equal every given value; null never matches, and None is no filter."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.where(F.col(name) == F.lit(value))
    return rows


def list_nodes(
    nodes: DataFrame, page: int = 1, size: int = 20, status: str | None = None, search: str | None = None
) -> DataFrame:
    """A page of nodes by ID, without their keys, after optional status and name or location filters."""
    rows = _equal(nodes, status=status)
    if search is not None:
        rows = rows.where(_match(["name", "location"], search, "like"))
    rows = rows.select(
        "node_id", "name", "location", "node_type", "status", "firmware_version", "last_seen", "created_at", "updated_at"
    )
    return _page(rows, [F.col("node_id")], page, size)


def list_users(
    users: DataFrame,
    page: int = 1,
    size: int = 20,
    role: str | None = None,
    is_active: bool | None = None,
    search: str | None = None,
) -> DataFrame:
    """A page of users, newest first, after optional role, active and name or email filters."""
    rows = _equal(users, role=role, is_active=is_active)
    if search is not None:
        rows = rows.where(_match(["username", "email"], search, "like"))
    rows = rows.select("user_id", "username", "email", "role", "is_active", "last_login", "created_at", "updated_at")
    return _page(rows, [F.col("created_at").desc_nulls_last(), F.col("user_id")], page, size)


def list_actuators(
    actuators: DataFrame,
    node_id: str | None = None,
    zone_id: str | None = None,
    actuator_type: str | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Actuators after optional filters; a node's own listing includes inactive ones."""
    rows = _equal(actuators, node_id=node_id, zone_id=zone_id, actuator_type=actuator_type)
    if active_only and node_id is None:
        rows = rows.where("is_active")
    return rows.select(
        "actuator_id", "node_id", "zone_id", "actuator_type", "pin_number", "max_runtime_seconds", "current_state", "is_active"
    )


def list_zones(zones: DataFrame, active_only: bool = True) -> DataFrame:
    """Zones with their position in grid order, active ones only unless asked otherwise."""
    rows = zones.where("status = 'active'") if active_only else zones
    order = [F.col(c).asc() for c in ("row_number", "column_number", "zone_id")]
    return with_position(rows, order).select(
        F.col("position").cast("int").alias("position"), "zone_id", "name", "row_number", "column_number", "plant_type",
        "planting_date", "target_temperature", "target_humidity", "target_soil_moisture", "irrigation_schedule", "status",
    )
