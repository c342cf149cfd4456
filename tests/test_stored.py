"""Jobs over the stored event and count collections against reference SQL."""

import pytest

from fulgur.plans import archive, counts
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (archive.typed_event_scan, archive.TYPED_EVENT_SCAN_SQL),
    (archive.events_since, archive.EVENTS_SINCE_SQL),
    (archive.ground_strikes, archive.GROUND_STRIKES_SQL),
    (archive.coordinate_range_check, archive.COORDINATE_RANGE_CHECK_SQL),
    (archive.archive_duplicates, archive.ARCHIVE_DUPLICATES_SQL),
    (archive.daily_ground_strikes, archive.DAILY_GROUND_STRIKES_SQL),
    (archive.archive_window_counts, archive.ARCHIVE_WINDOW_COUNTS_SQL),
    (archive.hourly_cell_counts, archive.HOURLY_CELL_COUNTS_SQL),
    (archive.top_cells_per_day, archive.TOP_CELLS_PER_DAY_SQL),
    (archive.power_stats_per_window, archive.POWER_STATS_PER_WINDOW_SQL),
    (archive.strongest_strikes_per_day, archive.STRONGEST_STRIKES_PER_DAY_SQL),
    (archive.ground_share_per_hour, archive.GROUND_SHARE_PER_HOUR_SQL),
    (archive.strikes_near_point, archive.STRIKES_NEAR_POINT_SQL),
    (archive.storm_sessions, archive.STORM_SESSIONS_SQL),
    (archive.heavy_hitter_cells, archive.HEAVY_HITTER_CELLS_SQL),
    (counts.all_counts, counts.ALL_COUNTS_SQL),
    (counts.current_counts, counts.CURRENT_COUNTS_SQL),
    (counts.counts_in_range, counts.COUNTS_IN_RANGE_SQL),
    (counts.late_correction_deltas, counts.LATE_CORRECTION_DELTAS_SQL),
    (counts.rolling_24h_counts, counts.ROLLING_24H_COUNTS_SQL),
    (counts.count_anomalies, counts.COUNT_ANOMALIES_SQL),
    (counts.count_reconciliation, counts.COUNT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql)
