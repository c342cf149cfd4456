"""Ingest and publish jobs against their reference SQL."""

import pytest

from fulgur.plans import ingest, publish, recount
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (ingest.ingest_events, ingest.INGEST_EVENTS_SQL, ()),
    (ingest.ingest_with_counts, ingest.INGEST_WITH_COUNTS_SQL, ()),
    (ingest.ingest_from_latest, ingest.INGEST_FROM_LATEST_SQL, ()),
    (ingest.ingested_events_since, ingest.INGESTED_EVENTS_SINCE_SQL, ()),
    (ingest.ingest_audit, ingest.INGEST_AUDIT_SQL, ()),
    (recount.watermark_tradeoff, recount.WATERMARK_TRADEOFF_SQL, ()),
    (recount.rebuild_counts, recount.REBUILD_COUNTS_SQL, ()),
    (recount.repair_events, recount.REPAIR_EVENTS_SQL, ()),
    (ingest.bounded_ingest, ingest.BOUNDED_INGEST_SQL, ()),
    (ingest.append_to_archive, ingest.APPEND_TO_ARCHIVE_SQL, ("extra",)),
    (ingest.append_panes, ingest.APPEND_PANES_SQL, ()),
    (ingest.merge_current_counts, ingest.MERGE_CURRENT_COUNTS_SQL, ()),
    (ingest.dedupe_events, ingest.DEDUPE_EVENTS_SQL, ()),
    (publish.publish_events, publish.PUBLISH_EVENTS_SQL, ("value",)),
    (publish.export_counts_to_topic, publish.EXPORT_COUNTS_TO_TOPIC_SQL, ("value",)),
    (publish.replay_archive_to_topic, publish.REPLAY_ARCHIVE_TO_TOPIC_SQL, ("value",)),
    (publish.count_published_events, publish.COUNT_PUBLISHED_EVENTS_SQL, ()),
    (publish.roundtrip_publish_ingest, publish.ROUNDTRIP_PUBLISH_INGEST_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, json_cols):
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql, json_cols=json_cols)
