"""Reviews of access: grants, roles and request limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.joins import lookup_join
from canopy.functions.timeexpr import as_datetime, ts
from canopy.functions.vocab import ROLE_DEFAULTS, ROLE_RANK
from canopy.operators.api import rate_limit_audit


def _default_actions(role: Column, resource: Column) -> Column:
    """What a role may do on a type of resource without a grant."""
    entries = {f"{r}:{t}": acts for r, table in ROLE_DEFAULTS.items() for t, acts in table.items()}
    table = F.create_map(*[x for k, acts in entries.items() for x in (F.lit(k), F.array(*map(F.lit, acts)).cast("array<string>"))])
    return F.coalesce(F.try_element_at(table, F.concat_ws(":", role, resource)), F.array().cast("array<string>"))


def permission_review(permissions: DataFrame, users: DataFrame, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Each grant's status, the actions it adds to the user's role and those it takes away.

    A grant stands in for the role's defaults on its resource, even when it has
    expired; then all default actions are lost.
    """
    owner = users.select(F.col("user_id").alias("_user"), "role", "is_active")
    rows = lookup_join(permissions, owner, F.col("user_id") == F.col("_user"))
    status = (
        F.when(F.col("_user").isNull(), "orphan")
        .when(~F.coalesce("is_active", F.lit(False)), "inactive_user")
        .when(F.col("role") == "admin", "admin")
        .when(F.col("expires_at") < ts(as_datetime(as_of)), "expired")
        .otherwise("active")
    )
    defaults, none = _default_actions(F.col("role"), F.col("resource_type")), F.array().cast("array<string>")
    held = F.filter("actions", lambda a: a.isNotNull())
    added = F.when(status == "active", F.array_except(held, defaults)).otherwise(none)
    lost = F.when(status == "active", F.array_except(defaults, held)).when(status == "expired", defaults).otherwise(none)
    return rows.select(
        "permission_id", "user_id", "resource_type", "resource_id", status.alias("status"),
        F.sort_array(added).alias("added_actions"), F.sort_array(lost).alias("lost_actions"),
    )


# The role that node routes require, by method.
NODE_ROUTE_ROLES = {"GET": "viewer", "POST": "manager", "PUT": "manager", "DELETE": "admin"}


def role_rank_audit(api_logs: DataFrame, users: DataFrame) -> DataFrame:
    """Each user request to a route that requires a role, and whether it succeeded without that role."""
    path = F.col("endpoint")
    under = lambda route: (path == route) | path.startswith(f"{route}/")
    node_role = F.try_element_at(F.create_map(*[F.lit(x) for pair in NODE_ROUTE_ROLES.items() for x in pair]), F.col("method"))
    is_node = under("/api/v1/nodes") & (path != "/api/v1/nodes/heartbeat")
    required = F.when(under("/api/v1/users"), "admin").when(is_node, node_role)
    asked = api_logs.where(F.col("user_id").isNotNull()).withColumn("required_role", required).where("required_role is not null")
    rows = lookup_join(asked, users.select("user_id", "role", "is_active"), "user_id")
    ranks = F.create_map(*[F.lit(x) for pair in ROLE_RANK.items() for x in pair])
    rank = lambda role: F.coalesce(F.try_element_at(ranks, F.col(role)), F.lit(0))
    allowed = F.coalesce(F.col("is_active"), F.lit(False)) & (rank("role") >= rank("required_role"))
    breach = ~allowed & F.coalesce(F.col("status_code") < 400, F.lit(False))
    return rows.select("log_id", "user_id", "timestamp", "required_role", "role", allowed.alias("allowed"), breach.alias("breach"))


def endpoint_limit_usage(rate_limits: DataFrame, api_logs: DataFrame) -> DataFrame:
    """Per active limit of a node: the requests it decided, how many it denies, and the highest count within a minute.

    Of several patterns that fit a request the longest decides, then the lowest ID.
    A node's limits travel to its requests as one short list.
    """
    rules = rate_limits.where(F.col("is_active") & F.col("node_id").isNotNull())
    # In LIKE, % stands for any text; what else has a meaning there is escaped.
    like = F.translate(F.regexp_replace("endpoint", r"([\\%_])", r"\\$1"), "*", "%")
    ranked = F.struct((-F.length("endpoint")).alias("order"), "limit_id", like.alias("pattern"))
    lists = rules.groupBy("node_id").agg(F.sort_array(F.collect_list(ranked)).alias("rules"))
    requests = lookup_join(api_logs.where("node_id is not null and timestamp is not null"), lists, "node_id", "inner")
    first = F.expr("try_element_at(filter(rules, r -> endpoint like r.pattern), 1).limit_id")
    decided = requests.select("log_id", "timestamp", first.alias("node_id")).where("node_id is not null")
    counts = rate_limit_audit(decided).select(F.col("node_id").alias("limit_id"), "current")
    usage = lookup_join(counts, rules.select("limit_id", "requests_per_minute"), "limit_id").groupBy("limit_id").agg(
        F.count("*").alias("requests"), F.count_if(F.col("current") > F.col("requests_per_minute")).alias("denied"), F.max("current").alias("peak")
    )
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "denied", "peak")]
    return rules.select("limit_id", "node_id", "endpoint", "requests_per_minute").join(usage, "limit_id", "left").select(
        "limit_id", "node_id", "endpoint", "requests_per_minute", *zero
    )
