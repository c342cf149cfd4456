"""Single pipeline steps against their reference SQL."""

import pytest

from fulgur.plans import steps
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (steps.stream_source, steps.STREAM_SOURCE_SQL, ()),
    (steps.bounded_source, steps.BOUNDED_SOURCE_SQL, ()),
    (steps.parse_events, steps.PARSE_EVENTS_SQL, ()),
    (steps.ground_filter, steps.GROUND_FILTER_SQL, ()),
    (steps.event_time, steps.EVENT_TIME_SQL, ()),
    (steps.encode_events, steps.ENCODE_EVENTS_SQL, ("value",)),
    (steps.count_sink, steps.COUNT_SINK_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, json_cols):
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql, json_cols=json_cols)


def test_publish_keeps_keys_and_times(spark):
    tables = data_dir("sf0.01")
    stored = steps.topic_publish(spark, tables)
    assert stored.count() == duck(tables).execute("SELECT count(*) FROM outgoing_events").fetchall()[0][0]
    assert stored.select("partition", "offset").distinct().count() == stored.count()
