"""Provider and publishing jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from portalpub.plans import publish_jobs as pj
from portalpub.plans import spoke_jobs as sj

PAIRS = [
    (sj.spoke_register_packages, sj.SPOKE_REGISTER_PACKAGES_SQL),
    (sj.spoke_pending_resources, sj.SPOKE_PENDING_RESOURCES_SQL),
    (sj.spoke_mark_published, sj.SPOKE_MARK_PUBLISHED_SQL),
    (sj.publish_spoke, sj.PUBLISH_SPOKE_SQL),
    (sj.spoke_published_log, sj.SPOKE_PUBLISHED_LOG_SQL),
    (sj.spoke_changed_links, sj.SPOKE_CHANGED_LINKS_SQL),
    (sj.shared_resource_ids, sj.SHARED_RESOURCE_IDS_SQL),
    (sj.ledger_provider_drift, sj.LEDGER_PROVIDER_DRIFT_SQL),
    (pj.refresh_links, pj.REFRESH_LINKS_SQL),
    (pj.export_round_trip, pj.EXPORT_ROUND_TRIP_SQL),
    (pj.publish_with_retries, pj.PUBLISH_WITH_RETRIES_SQL),
    (pj.publish_datasets, pj.PUBLISH_DATASETS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)
