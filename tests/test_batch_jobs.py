"""Intake, catalog, change and audit jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from portalpub.plans import audit_jobs as aj
from portalpub.plans import catalog_jobs as cj
from portalpub.plans import change_jobs as ch
from portalpub.plans import intake_jobs as ij

PAIRS = [
    (ij.validate_requests, ij.VALIDATE_REQUESTS_SQL),
    (ij.validate_email, ij.VALIDATE_EMAIL_SQL),
    (ij.map_frequency, ij.MAP_FREQUENCY_SQL),
    (ij.normalize_requests, ij.NORMALIZE_REQUESTS_SQL),
    (ij.request_intake, ij.REQUEST_INTAKE_SQL),
    (ij.register_requests, ij.REGISTER_REQUESTS_SQL),
    (cj.catalog_inventory, cj.CATALOG_INVENTORY_SQL),
    (cj.catalog_namespaces, cj.CATALOG_NAMESPACES_SQL),
    (cj.catalog_select, cj.CATALOG_SELECT_SQL),
    (cj.unregistered_catalog_tables, cj.UNREGISTERED_CATALOG_TABLES_SQL),
    (ch.snapshot_changes, ch.SNAPSHOT_CHANGES_SQL),
    (ch.changes_inserted, ch.CHANGES_INSERTED_SQL),
    (ch.changes_updated, ch.CHANGES_UPDATED_SQL),
    (ch.changes_upserted, ch.CHANGES_UPSERTED_SQL),
    (ch.snapshot_duplicate_keys, ch.SNAPSHOT_DUPLICATE_KEYS_SQL),
    (ch.state_before, ch.STATE_BEFORE_SQL),
    (ch.net_changes, ch.NET_CHANGES_SQL),
    (ch.version_log_dedup, ch.VERSION_LOG_DEDUP_SQL),
    (ch.late_writes, ch.LATE_WRITES_SQL),
    (ch.provider_current_state, ch.PROVIDER_CURRENT_STATE_SQL),
    (ch.provider_changes_between, ch.PROVIDER_CHANGES_BETWEEN_SQL),
    (ch.expired_provider_links, ch.EXPIRED_PROVIDER_LINKS_SQL),
    (ch.provider_key_history, ch.PROVIDER_KEY_HISTORY_SQL),
    (cj.oversized_sources, cj.OVERSIZED_SOURCES_SQL),
    (aj.response_ids, aj.RESPONSE_IDS_SQL),
    (aj.error_records, aj.ERROR_RECORDS_SQL),
    (aj.portal_call_outcomes, aj.PORTAL_CALL_OUTCOMES_SQL),
    (aj.reply_id_conflicts, aj.REPLY_ID_CONFLICTS_SQL),
    (aj.retry_queue, aj.RETRY_QUEUE_SQL),
    (aj.refresh_counts_daily, aj.REFRESH_COUNTS_DAILY_SQL),
    (aj.refresh_coverage_daily, aj.REFRESH_COVERAGE_DAILY_SQL),
    (aj.error_summary, aj.ERROR_SUMMARY_SQL),
    (aj.refresh_run_gaps, aj.REFRESH_RUN_GAPS_SQL),
    (aj.expired_links, aj.EXPIRED_LINKS_SQL),
    (aj.expiring_links, aj.EXPIRING_LINKS_SQL),
    (aj.audit_log_append, aj.AUDIT_LOG_APPEND_SQL),
    (aj.audit_log_partition, aj.AUDIT_LOG_PARTITION_SQL),
    (aj.flatten_json_array, aj.FLATTEN_JSON_ARRAY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)
