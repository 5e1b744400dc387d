"""API log analytics: usage, traffic, rate limits, sessions, error throttling, access audit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.sequence import sessionize
from canopy.functions.timeexpr import as_datetime, in_time_range, ts
from canopy.functions.vocab import ROLE_DEFAULTS, ROLE_RANK


def api_usage_daily(
    api_logs: DataFrame, node_id: str | None = None, days: int = 7, as_of="2026-03-30T00:00:00Z"
) -> DataFrame:
    """Requests per node, endpoint and UTC date for the ``days`` dates ending on ``as_of``'s date."""
    last = as_datetime(as_of).date()
    first = last - dt.timedelta(days=days - 1)
    rows = api_logs.where(F.col("node_id").isNotNull())
    if node_id is not None:
        rows = rows.where(F.col("node_id") == node_id)
    lo = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    hi = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    rows = in_time_range(rows, lo, hi, "timestamp", closed="left")
    return rows.groupBy("node_id", "endpoint", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def api_traffic(api_logs: DataFrame, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Request count, errors and mean response time over ``[as_of - 1h, as_of]``."""
    end = as_datetime(as_of)
    rows = in_time_range(api_logs, end - dt.timedelta(hours=1), end, "timestamp")
    return rows.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("error_requests"),
        F.avg("response_time_ms").cast("double").alias("avg_response_time_ms"),
    )


def rate_limit_audit(
    api_logs: DataFrame, limit: int = 120, window_seconds: int = 60, chunk_seconds: int = 3600
) -> DataFrame:
    """Replay a sliding-log rate limit per node: each request's window count and verdict.

    The window of a request at ``t`` is ``(t - window, t]``, counting denied
    requests and every request at the same instant. Each node's timeline is cut
    into chunks; rows in the last window of a chunk are copied into the next one
    as context, so every window is complete inside one (node, chunk) slice and
    a busy node spreads over many tasks.
    """
    w_us = int(window_seconds * 1_000_000)
    c_us = max(int(chunk_seconds * 1_000_000), w_us)
    req = api_logs.where(F.col("node_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "log_id", "node_id", "timestamp", F.unix_micros("timestamp").alias("_t")
    )
    req = req.withColumn("_chunk", F.floor(F.col("_t") / F.lit(c_us)))
    own = req.withColumn("_own", F.lit(True))
    context = req.where(F.col("_t") > (F.col("_chunk") + 1) * c_us - w_us).withColumns(
        {"_chunk": F.col("_chunk") + 1, "_own": F.lit(False)}
    )
    frame = (
        Window.partitionBy("node_id", "_chunk").orderBy("_t").rangeBetween(-(w_us - 1), 0)
    )
    counted = (
        own.unionByName(context)
        .withColumns({"current": F.count(F.lit(1)).over(frame), "_oldest": F.min("_t").over(frame)})
        .where(F.col("_own"))
    )
    return counted.select(
        "log_id",
        "node_id",
        "timestamp",
        F.col("current").cast("bigint").alias("current"),
        (F.col("current") <= limit).alias("allowed"),
        F.greatest(F.lit(limit) - F.col("current"), F.lit(0)).cast("bigint").alias("remaining"),
        F.timestamp_micros(F.col("_oldest") + w_us).alias("reset_time"),
    )


def user_sessions(api_logs: DataFrame, ttl: int = 86400, as_of="2026-03-30T00:00:00Z") -> DataFrame:
    """Sessions per user where each request extends the session to ``timestamp + ttl``.

    A request at or before the session's expiry joins it; sessions are numbered
    with the day-sliced sessionizer, so a very busy user spreads over many tasks.
    """
    end = ts(as_datetime(as_of))
    rows = api_logs.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select("user_id", "timestamp")
    sessions = sessionize(rows, ["user_id"], "timestamp", int(ttl) * 1_000_000).groupBy("user_id", "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("request_count"),
    )
    expiry = F.timestamp_micros(F.unix_micros("_last") + F.lit(int(ttl) * 1_000_000))
    return sessions.select(
        "user_id",
        "session_start",
        expiry.alias("session_expiry"),
        "request_count",
        ((F.col("session_start") <= end) & (end < expiry)).alias("active"),
    )


NULL_KEY = "\u0000"
DAY_US = 86_400_000_000
_SLOT = 1 << 40


def _grouped_chains(pdf: pd.DataFrame, gap: int):
    """Sort one partition by (key, day, time, order) and link each event to the next keepable one.

    Returns the sorted frame, each row's group start and end positions, and
    ``nxt``: the first later event of the same group at least ``gap`` after it
    (the group end when there is none). Groups are packed into one sorted
    array, so every group of the partition is handled in one vectorised pass.
    """
    pdf = pdf.sort_values(["_key", "_day", "_t", "_o"], kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    new_group = np.ones(n, dtype=bool)
    if n > 1:
        new_group[1:] = (pdf["_key"].to_numpy()[1:] != pdf["_key"].to_numpy()[:-1]) | (
            pdf["_day"].to_numpy()[1:] != pdf["_day"].to_numpy()[:-1]
        )
    gid = np.cumsum(new_group) - 1
    starts = np.flatnonzero(new_group)
    ends = np.append(starts[1:], n)
    g_start, g_end = starts[gid], ends[gid]
    offset = pdf["_t"].to_numpy() - pdf["_day"].to_numpy() * DAY_US
    packed = gid.astype(np.int64) * _SLOT + offset
    nxt = np.minimum(np.searchsorted(packed, packed + gap, side="left"), g_end)
    return pdf, g_start, g_end, offset, nxt


def throttle_events(
    events: DataFrame, key: str, time_col: str, order_col: str, interval_seconds: int = 60
) -> DataFrame:
    """Keep an event when ``interval`` has passed since the last kept event of its key.

    Exact and split by key and UTC day. Inside a day, the kept events depend only
    on the first kept one, which is one of the events in the day's first
    interval (or the first event after it). Per day, each such candidate's chain
    end is computed in parallel; a short pass per key over these day summaries
    picks each day's true first kept event; a last parallel pass emits the
    chains. Returns the kept rows of ``events`` unchanged; ``order_col`` breaks
    ties between equal times and must be unique.
    """
    gap = int(interval_seconds * 1_000_000)
    if not 0 < gap <= DAY_US:
        raise ValueError("interval must be within (0, 1 day]")
    base = events.select(
        "*",
        F.coalesce(F.col(key), F.lit(NULL_KEY)).alias("_key"),
        F.unix_micros(time_col).alias("_t"),
    ).withColumn("_day", F.floor(F.col("_t") / F.lit(DAY_US)))
    slim = base.select("_key", "_day", "_t", F.col(order_col).cast("string").alias("_o"))

    def summarise(batches):
        frames = list(batches)
        if not frames:
            return
        pdf, g_start, g_end, offset, nxt = _grouped_chains(pd.concat(frames, ignore_index=True), gap)
        n = len(pdf)
        idx = np.arange(n)
        last = np.where(nxt < g_end, nxt, idx)
        for _ in range(max(1, int(np.ceil(np.log2(n + 1))) + 1)):
            last = last[last]
        first_after = (offset >= gap) & ((idx == g_start) | (offset[np.maximum(idx - 1, 0)] < gap))
        cand = (offset < gap) | first_after
        t = pdf["_t"].to_numpy()
        yield pd.DataFrame(
            {
                "_key": pdf["_key"].to_numpy()[cand],
                "_day": pdf["_day"].to_numpy()[cand],
                "_idx": (idx - g_start)[cand],
                "_ct": t[cand],
                "_exit": t[last][cand],
            }
        )

    grouped = slim.repartition("_key", "_day")
    summary = grouped.mapInPandas(summarise, "_key string, _day long, _idx long, _ct long, _exit long")

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_day", "_idx"], kind="mergesort")
        out_day, out_idx = [], []
        threshold = None
        for day, part in pdf.groupby("_day", sort=True):
            ct = part["_ct"].to_numpy()
            pick = 0 if threshold is None else int(np.searchsorted(ct, threshold, side="left"))
            if pick >= len(ct):
                continue
            out_day.append(day)
            out_idx.append(int(part["_idx"].iloc[pick]))
            threshold = int(part["_exit"].iloc[pick]) + gap
        return pd.DataFrame({"_key": pdf["_key"].iloc[0], "_day": out_day, "_start": out_idx})

    starts = summary.groupBy("_key").applyInPandas(choose, "_key string, _day long, _start long")

    def emit(batches):
        frames = list(batches)
        if not frames:
            return
        pdf, g_start, g_end, _, nxt = _grouped_chains(pd.concat(frames, ignore_index=True), gap)
        begin = pdf["_start"].to_numpy() + g_start
        heads = np.unique(begin)
        keep = []
        for i in heads:
            end = g_end[i]
            while i < end:
                keep.append(i)
                i = nxt[i]
        yield pdf.loc[keep, ["_key", "_day", "_t", "_o"]]

    kept = (
        slim.join(starts, ["_key", "_day"])
        .repartition("_key", "_day")
        .mapInPandas(emit, "_key string, _day long, _t long, _o string")
    )
    kept = kept.withColumnRenamed("_o", "_order")
    return (
        base.withColumn("_order", F.col(order_col).cast("string"))
        .join(kept, ["_key", "_day", "_t", "_order"], "left_semi")
        .drop("_key", "_day", "_t", "_order")
    )


def throttle_alerts(api_logs: DataFrame, interval: int = 60) -> DataFrame:
    """API error events thinned to at most one per node and interval, from the last kept one."""
    errors = api_logs.where((F.col("status_code") >= 400) & F.col("timestamp").isNotNull()).select(
        "log_id", "node_id", "timestamp", "status_code"
    )
    return throttle_events(errors, "node_id", "timestamp", "log_id", interval)


def _resource_of(endpoint) -> tuple:
    parts = F.split(F.regexp_replace(endpoint, r"^/api/v1/", ""), "/")
    return parts[0], F.when(F.size(parts) > 1, parts[1])


def audit_access(
    api_logs: DataFrame, users: DataFrame, permissions: DataFrame | None = None, as_of=None, required_role: str | None = None
) -> DataFrame:
    """Decide per logged user request whether the user may act on the resource.

    Requests are API log rows with a user; the resource type and ID come from
    the path and the action from the method (GET read, POST write or control,
    PUT and PATCH update, DELETE delete). Admins always pass and inactive or
    unknown users fail, as do those whose role ranks below ``required_role``, if
    given. Otherwise an exact (user, type, ID) grant decides, and an expired grant
    denies without falling back; of several grants for the same, the newest counts.
    With no grant the role's default actions decide.
    """
    req = api_logs.where(F.col("user_id").isNotNull())
    rtype, rid = _resource_of(F.col("endpoint"))
    method = F.upper("method")
    action = (
        F.when(method == "GET", "read")
        .when((method == "POST") & F.col("endpoint").endswith("/control"), "control")
        .when(method == "POST", "write")
        .when(method.isin("PUT", "PATCH"), "update")
        .when(method == "DELETE", "delete")
        .otherwise(F.lower("method"))
    )
    req = req.select(
        "log_id", "user_id", "timestamp",
        rtype.alias("resource_type"), rid.alias("resource_id"), action.alias("action"),
    )
    u = users.select("user_id", "role", F.col("is_active").alias("_active"))
    out = req.join(u, "user_id", "left")
    if permissions is not None:
        newest = F.max_by(F.struct("actions", "expires_at"), F.struct("created_at", "permission_id"))
        g = permissions.groupBy("user_id", "resource_type", "resource_id").agg(newest.alias("grant")).select(
            F.col("user_id").alias("_gu"),
            F.col("resource_type").alias("_gt"),
            F.col("resource_id").alias("_gi"),
            F.col("grant.actions").alias("_ga"),
            F.col("grant.expires_at").alias("_ge"),
        )
        cond = (
            (out["user_id"] == g["_gu"])
            & (out["resource_type"] == g["_gt"])
            & out["resource_id"].eqNullSafe(g["_gi"])
        )
        out = out.join(g, cond, "left")
    else:
        out = out.withColumns(
            {"_gu": F.lit(None).cast("string"), "_ga": F.lit(None).cast("array<string>"), "_ge": F.lit(None).cast("timestamp")}
        )
    when_ = F.coalesce(F.col("timestamp"), ts(as_datetime(as_of)) if as_of else F.current_timestamp())
    defaults = F.create_map(
        *[
            x
            for role, table in ROLE_DEFAULTS.items()
            for rt, acts in table.items()
            for x in (F.lit(f"{role}:{rt}"), F.array(*[F.lit(a) for a in acts]).cast("array<string>"))
        ]
    )
    default_ok = F.coalesce(
        F.array_contains(
            F.try_element_at(defaults, F.concat_ws(":", F.col("role"), F.col("resource_type"))),
            F.col("action"),
        ),
        F.lit(False),
    )
    expired = F.col("_ge").isNotNull() & (F.col("_ge") <= when_)
    ranks = F.create_map(*[F.lit(x) for pair in ROLE_RANK.items() for x in pair])
    too_low = F.coalesce(F.try_element_at(ranks, F.col("role")), F.lit(0)) < (ROLE_RANK[required_role] if required_role else 0)
    basis = (
        F.when(F.col("role").isNull(), "unknown_user")
        .when(~F.coalesce(F.col("_active"), F.lit(True)), "inactive")
        .when(F.col("role") == "admin", "admin")
        .when(too_low, "role_rank")
        .when(F.col("_gu").isNotNull() & expired, "expired_grant")
        .when(F.col("_gu").isNotNull(), "grant")
        .otherwise("role_default")
    )
    allowed = (
        F.when(basis == "admin", True)
        .when(basis.isin("unknown_user", "inactive", "role_rank", "expired_grant"), False)
        .when(basis == "grant", F.coalesce(F.array_contains("_ga", F.col("action")), F.lit(False)))
        .otherwise(default_ok)
    )
    return out.select(
        "log_id", "user_id", "role", "resource_type", "resource_id", "action",
        allowed.alias("allowed"), basis.alias("basis"),
    )
