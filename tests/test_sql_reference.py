"""Each report equals its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from conftest import sf
from vulnframe.plans import mentions, profiles, reports, usage

CASES = {
    "cve_lookup": (reports.run_cve_lookup, reports.CVE_LOOKUP_SQL),
    "severity_distribution": (reports.run_severity_distribution, reports.SEVERITY_DISTRIBUTION_SQL),
    "worst_products": (reports.run_worst_products, reports.WORST_PRODUCTS_SQL),
    "highest_impact": (reports.run_highest_impact, reports.HIGHEST_IMPACT_SQL),
    "highest_exploitability": (reports.run_highest_exploitability,
                               reports.HIGHEST_EXPLOITABILITY_SQL),
    "top_attack_vectors": (reports.run_top_attack_vectors, reports.TOP_ATTACK_VECTORS_SQL),
    "latest_metrics": (reports.run_latest_metrics, reports.LATEST_METRICS_SQL),
    "recent_critical_cves": (reports.run_recent_critical_cves, reports.RECENT_CRITICAL_CVES_SQL),
    "lookup_requests": (reports.run_lookup_requests, reports.LOOKUP_REQUESTS_SQL),
    "status_distribution": (profiles.run_status_distribution, profiles.STATUS_DISTRIBUTION_SQL),
    "cves_per_source": (profiles.run_cves_per_source, profiles.CVES_PER_SOURCE_SQL),
    "monthly_published": (profiles.run_monthly_published, profiles.MONTHLY_PUBLISHED_SQL),
    "score_histogram": (profiles.run_score_histogram, profiles.SCORE_HISTOGRAM_SQL),
    "cvss_version_mix": (profiles.run_cvss_version_mix, profiles.CVSS_VERSION_MIX_SQL),
    "reference_host_counts": (profiles.run_reference_host_counts,
                              profiles.REFERENCE_HOST_COUNTS_SQL),
    "severity_by_year": (profiles.run_severity_by_year, profiles.SEVERITY_BY_YEAR_SQL),
    "name_unlisted_products": (mentions.run_name_unlisted_products,
                               mentions.NAME_UNLISTED_PRODUCTS_SQL),
    "severity_trend_by_source": (profiles.run_severity_trend_by_source,
                                 profiles.SEVERITY_TREND_BY_SOURCE_SQL),
    "attack_vector_by_severity": (profiles.run_attack_vector_by_severity,
                                  profiles.ATTACK_VECTOR_BY_SEVERITY_SQL),
    "product_cve_counts": (profiles.run_product_cve_counts, profiles.PRODUCT_CVE_COUNTS_SQL),
    "vendor_product_conflicts": (profiles.run_vendor_product_conflicts,
                                 profiles.VENDOR_PRODUCT_CONFLICTS_SQL),
    "missing_english_description": (profiles.run_missing_english_description,
                                    profiles.MISSING_ENGLISH_DESCRIPTION_SQL),
    "criteria_to_cves": (profiles.run_criteria_to_cves, profiles.CRITERIA_TO_CVES_SQL),
    "severity_score_consistency": (profiles.run_severity_score_consistency,
                                   profiles.SEVERITY_SCORE_CONSISTENCY_SQL),
    "orphan_children": (profiles.run_orphan_children, profiles.ORPHAN_CHILDREN_SQL),
    "request_daily_counts": (usage.run_request_daily_counts, usage.REQUEST_DAILY_COUNTS_SQL),
    "top_requested_cves": (usage.run_top_requested_cves, usage.TOP_REQUESTED_CVES_SQL),
}

TABLES = ["feed_files", "cves", "cve_impact", "cve_description", "cve_cpe", "cve_references",
          "api_requests"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, folder, name):
    root = sf(folder)
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    job, sql = CASES[name]
    got = _bag(job(spark, root).collect())
    want = _bag(duck.sql(sql).fetchall())
    assert got == want


def test_severity_rows_follow_domain_order(spark):
    rows = reports.run_severity_distribution(spark, sf("sf0.01")).collect()
    order = ["NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL"]
    labels = [r.severity for r in rows]
    assert labels == sorted(labels, key=order.index)


def test_lookup_miss_is_empty(spark):
    assert reports.run_cve_lookup(spark, sf("sf0.01"), " cve-2023-0000017 ").count() == 0


def test_bad_window_bound_is_an_error(spark):
    with pytest.raises(ValueError):
        reports.run_highest_impact(spark, sf("sf0.01"), "2023-13-01")
    with pytest.raises(ValueError):
        reports.run_highest_impact(spark, sf("sf0.01"), "yesterday")
