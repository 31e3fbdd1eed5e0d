import datetime

import numpy as np

from quarry.operators.sequences import sessions

GAP = datetime.timedelta(minutes=30)


def by_hand(events):
    found = []
    for key, at, tie, value in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        if found and found[-1][0] == key and at < found[-1][2] + GAP:
            found[-1] = (key, found[-1][1], at, found[-1][3] + 1, found[-1][4], value)
        else:
            found.append((key, at, at, 1, value, value))
    return found


def test_sessions_over_several_hours(spark):
    rng = np.random.default_rng(3)
    start = datetime.datetime(2026, 3, 1)
    # Whole multiples of ten minutes: many events at the same time, on the hour and exactly 30 minutes apart.
    events = [(int(rng.integers(6)), start + datetime.timedelta(minutes=10 * int(rng.integers(400))), i, f"page {i}") for i in range(1500)]
    rows = spark.createDataFrame(events, "k int, at timestamp, id int, url string")
    got = sessions(rows, "k", "at", "id", "url", "30 minutes").collect()
    expected = by_hand(events)
    assert max(e[2] - e[1] for e in expected) > datetime.timedelta(hours=3)
    assert sorted(map(tuple, got)) == expected
