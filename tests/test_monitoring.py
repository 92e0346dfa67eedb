"""Request-metric jobs against their SQL statements; approximate jobs against exact answers."""

import math

import pytest
from conftest import assert_same, duck, sf_dir

from hestia.plans import monitoring as m

CASES = [
    (m.request_counts, m.REQUEST_COUNTS_SQL),
    (m.request_rate, m.REQUEST_RATE_SQL),
    (m.status_distribution, m.STATUS_DISTRIBUTION_SQL),
    (m.error_rate, m.ERROR_RATE_SQL),
    (m.rate_limit_violations, m.RATE_LIMIT_VIOLATIONS_SQL),
    (m.latency_histogram, m.LATENCY_HISTOGRAM_SQL),
    (m.prediction_outcomes, m.PREDICTION_OUTCOMES_SQL),
    (m.latency_quantiles, m.LATENCY_QUANTILES_SQL),
    (m.upstream_overhead, m.UPSTREAM_OVERHEAD_SQL),
    (m.counter_increase, m.COUNTER_INCREASE_SQL),
    (m.service_status, m.SERVICE_STATUS_SQL),
    (m.active_connections, m.ACTIVE_CONNECTIONS_SQL),
    (m.threshold_alerts, m.THRESHOLD_ALERTS_SQL),
    (m.request_dashboard, m.REQUEST_DASHBOARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = sf_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_bounds(spark, folder):
    path = sf_dir(folder)
    exact = duck(path).sql("""
        SELECT service, endpoint, list_sort(list(duration)) AS d
        FROM (SELECT DISTINCT ON (request_id, service) * FROM request_events)
        WHERE duration IS NOT NULL GROUP BY 1, 2""").fetchall()
    exact = {(s, e): d for s, e, d in exact}
    got = m.approx_latency_percentiles(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        d = exact[(r.service, r.endpoint)]
        assert r["count"] == len(d)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = d[min(max(math.floor((q - 0.01) * len(d)) - 1, 0), len(d) - 1)]
            hi = d[min(max(math.ceil((q + 0.01) * len(d)) - 1, 0), len(d) - 1)]
            assert lo <= v <= hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_clients_within_five_percent(spark, folder):
    path = sf_dir(folder)
    exact = duck(path).sql("""
        SELECT service, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
               count(DISTINCT client) AS clients
        FROM (SELECT DISTINCT ON (request_id, service) * FROM request_events) GROUP BY 1, 2""").fetchall()
    exact = {(s, d): (n, c) for s, d, n, c in exact}
    got = m.approx_distinct_clients(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.service, r.day)]
        assert r.requests == n
        assert r.clients <= n
        assert abs(r.clients - c) <= 0.05 * c
