import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from canopy.plans import storage_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.run_load_time_series, J.LOAD_TIME_SERIES_SQL),
    (J.run_apply_retention, J.APPLY_RETENTION_SQL),
    (J.run_purge_api_logs, J.PURGE_API_LOGS_SQL),
    (J.run_compact_partitions, J.COMPACT_PARTITIONS_SQL),
    (J.run_record_job_metrics, J.RECORD_JOB_METRICS_SQL),
    (J.run_refresh_rollup, J.REFRESH_ROLLUP_SQL),
    (J.run_backfill_rollup, J.BACKFILL_ROLLUP_SQL),
    (J.run_realtime_rollup, J.REALTIME_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_storage_jobs_match_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), duck(base), sql, rel=1e-7)


def test_maintenance_report_lists_all_tables(spark, sf001):
    report = json.loads(J.run_maintenance_report(spark, sf001).first().report)
    assert {t["table_name"] for t in report["storage"]} == set(J.STATS_TABLES) and report["data_age"]
