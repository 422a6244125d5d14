"""Registry jobs against their reference SQL, on the sample tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from portalpub.plans import registry_jobs as rj

PAIRS = [
    (rj.registry_scan, rj.REGISTRY_SCAN_SQL),
    (rj.derive_names, rj.DERIVE_NAMES_SQL),
    (rj.row_fingerprint, rj.ROW_FINGERPRINT_SQL),
    (rj.conform_rows, rj.CONFORM_ROWS_SQL),
    (rj.rows_with_status, rj.ROWS_WITH_STATUS_SQL),
    (rj.request_bodies, rj.REQUEST_BODIES_SQL),
    (rj.sign_links, rj.SIGN_LINKS_SQL),
    (rj.create_packages, rj.CREATE_PACKAGES_SQL),
    (rj.create_resources, rj.CREATE_RESOURCES_SQL),
    (rj.update_resources, rj.UPDATE_RESOURCES_SQL),
    (rj.attach_package_ids, rj.ATTACH_PACKAGE_IDS_SQL),
    (rj.mark_published, rj.MARK_PUBLISHED_SQL),
    (rj.deregister_by_id, rj.DEREGISTER_BY_ID_SQL),
    (rj.deregister_by_fingerprint, rj.DEREGISTER_BY_FINGERPRINT_SQL),
    (rj.deregister, rj.DEREGISTER_SQL),
    (rj.duplicate_registrations, rj.DUPLICATE_REGISTRATIONS_SQL),
    (rj.package_name_clashes, rj.PACKAGE_NAME_CLASHES_SQL),
    (rj.unsafe_table_keys, rj.UNSAFE_TABLE_KEYS_SQL),
    (rj.registry_missing_sources, rj.REGISTRY_MISSING_SOURCES_SQL),
    (rj.publish_status_summary, rj.PUBLISH_STATUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)
