"""Log-analytics jobs against their SQL statements."""

import pytest
from conftest import assert_same, duck, sf_dir

from hestia.plans import logs as g

CASES = [
    (g.search_logs, g.SEARCH_LOGS_SQL),
    (g.parse_log_messages, g.PARSE_LOG_MESSAGES_SQL),
    (g.log_counts, g.LOG_COUNTS_SQL),
    (g.log_time_range, g.LOG_TIME_RANGE_SQL),
    (g.combine_service_logs, g.COMBINE_SERVICE_LOGS_SQL),
    (g.request_traces, g.REQUEST_TRACES_SQL),
    (g.filter_logged_endpoints, g.FILTER_LOGGED_ENDPOINTS_SQL),
    (g.classify_bodies, g.CLASSIFY_BODIES_SQL),
    (g.ingest_logs_batch, g.INGEST_LOGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = sf_dir(folder)
    assert_same(job(spark, path), duck(path), sql)
