"""Pane history against a direct model of the counting rules, on random logs.

The logs are made up by hypothesis: a few windows, ground and sky records,
arrivals from on time to days late, and exact copies of records.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fulgur.operators import lateness as L

HOUR, MINUTE, DAY = 3_600_000, 60_000, 86_400_000
BASE = 1_750_000_000_000 - 1_750_000_000_000 % HOUR


def model(log):
    """Panes by the rules, computed record by record in arrival order."""
    ticks = sorted({a - a % MINUTE for _, _, a, _ in log})
    tick_max = defaultdict(lambda: -(2**63))
    for _, t, a, _ in log:
        tick_max[a - a % MINUTE] = max(tick_max[a - a % MINUTE], t)
    mark, running = {}, None
    for k in ticks:
        mark[k] = None if running is None else running - DAY
        running = tick_max[k] if running is None else max(running, tick_max[k])
    on_time, late = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for _, t, a, ground in log:
        if not ground:
            continue
        start = t - t % HOUR
        to = start + HOUR - 1
        w = mark[a - a % MINUTE]
        if w is None or w <= to:
            on_time[(start - 1, to)] += 1
        elif w <= to + L.LATENESS_MS:
            late[(start - 1, to)][a - a % MINUTE] += 1
    panes = []
    for win in set(on_time) | set(late):
        index, total = 0, on_time.get(win, 0)
        if win in on_time:
            panes.append((total, *win, 0, "ON_TIME"))
            index = 1
        due = None
        for tick in sorted(late[win]):
            if due is not None and tick >= due:
                panes.append((total, *win, index, "LATE"))
                index += 1
                due = None
            if due is None:
                due = tick + L.LATE_DELAY_MS
            total += late[win][tick]
        if due is not None:
            panes.append((total, *win, index, "LATE"))
    return sorted(panes)


record = st.tuples(
    st.integers(0, 5),  # window
    st.integers(0, HOUR - 1),  # offset in the window
    st.sampled_from([0, 30_000, 20 * MINUTE, 24 * HOUR, 25 * HOUR, 26 * HOUR, 27 * HOUR, 40 * HOUR]),
    st.integers(0, 9 * MINUTE),  # extra arrival delay
    st.booleans(),  # ground
    st.booleans(),  # exported twice
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_pane_history_follows_the_rules(spark, rows):
    log, frame = [], []
    for i, (win, off, delay, extra, ground, copied) in enumerate(rows):
        t = BASE + win * HOUR + off
        a = t + delay + extra
        log.append((i, t, a, ground))
        for _ in range(2 if copied else 1):
            frame.append((i, t, a - a % MINUTE, ground, t - t % HOUR - 1, t - t % HOUR + HOUR - 1))
    records = spark.createDataFrame(
        frame, "offset long, t long, tick long, ground boolean, `from` long, `to` long")
    records = records.dropDuplicates(["offset"])
    got = sorted(tuple(r) for r in L.pane_history(L.classify(records)).collect())
    assert got == model(log)
    by_window = defaultdict(list)
    for strikes, lo, hi, index, _ in got:
        by_window[(lo, hi)].append((index, strikes))
    for panes in by_window.values():
        totals = [s for _, s in sorted(panes)]
        assert totals == sorted(totals) and [i for i, _ in sorted(panes)] == list(range(len(panes)))
