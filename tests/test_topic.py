"""Topic jobs against their reference SQL."""

import pytest

from fulgur.plans import topic
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (topic.read_topic_records, topic.READ_TOPIC_RECORDS_SQL),
    (topic.distinct_topic_records, topic.DISTINCT_TOPIC_RECORDS_SQL),
    (topic.assign_windows, topic.ASSIGN_WINDOWS_SQL),
    (topic.topic_validation, topic.TOPIC_VALIDATION_SQL),
    (topic.redelivered_records, topic.REDELIVERED_RECORDS_SQL),
    (topic.offset_gaps, topic.OFFSET_GAPS_SQL),
    (topic.payload_clock_skew, topic.PAYLOAD_CLOCK_SKEW_SQL),
    (topic.unknown_field_inventory, topic.UNKNOWN_FIELD_INVENTORY_SQL),
    (topic.lateness_profile, topic.LATENESS_PROFILE_SQL),
    (topic.partition_report, topic.PARTITION_REPORT_SQL),
    (topic.station_activity, topic.STATION_ACTIVITY_SQL),
    (topic.station_health, topic.STATION_HEALTH_SQL),
    (topic.window_strike_counts, topic.WINDOW_STRIKE_COUNTS_SQL),
    (topic.station_hourly_counts, topic.STATION_HOURLY_COUNTS_SQL),
    (topic.sliding_window_counts, topic.SLIDING_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_records_are_the_earliest_arrivals(spark, scale):
    tables = data_dir(scale)
    assert_same(topic.first_records(spark, tables), duck(tables), topic.FIRST_RECORDS_SQL)


def test_distinct_stations_within_bound(spark):
    """Estimates lie within 5 % of the exact count, and are exact below 10."""
    tables = data_dir("sf0.01")
    exact = dict(((r[0], r[1]), r[2]) for r in
                 duck(tables).execute(topic.APPROX_DISTINCT_STATIONS_SQL).fetchall())
    got = {(r["from"], r["to"]): r["stations"]
           for r in topic.approx_distinct_stations(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for w, n in exact.items():
        if n < 10:
            assert got[w] == n
        else:
            assert abs(got[w] - n) <= 0.05 * n
