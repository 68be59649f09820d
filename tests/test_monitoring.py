"""Study monitoring and release, on rows made up here and against plain Python."""

from collections import defaultdict
from datetime import date, datetime

import pytest
from pulsegrid.operators import release

DAY = 86_400_000


def test_released_samples_hide_dates_and_names(spark, data_dir):
    # Made-up samples: A's first valid zone is New York's, before and after the clocks change there.
    at = lambda *x: int((datetime(*x) - datetime(1970, 1, 1)).total_seconds() * 1000)
    start = at(2024, 3, 10, 4, 30) + 7
    rows = [("A", "x", start, " BST"), ("A", "x", start + DAY, " America/New_York "), ("A", "y", start + DAY, "Asia/Tokyo"), ("A", "x", None, "Asia/Tokyo"), ("a", "x", start, None), (None, "x", start, None)]
    table = spark.createDataFrame([(*r, *[1.0] * 7) for r in rows], "participant_id string, data_type string, unixTimestampInMs long, timezone string, " + ", ".join(
        f"{c} double" for c in ("bbi", "beatsPerMinute", "stressLevel", "steps", "totalSteps", "zeroCrossingCount", "spo2")))
    got = release.shareable_samples(spark, table, "made-up secret").collect()
    names = {r.participant for r in got}
    assert len(got) == len(rows) and len(names) == 3 and not names & {"A", "a"}
    first = (23 * 60 + 30) * 60_000 + 7
    by_name = defaultdict(list)
    for r in got:
        by_name[r.participant].append(r.study_time_ms)
    assert sorted(map(len, by_name.values())) == [1, 1, 4]
    assert all(set(v) == ({first, first + DAY, None} if len(v) == 4 else {start % DAY}) for v in by_name.values())
    assert {r.participant for r in release.shareable_samples(spark, table, "another").collect()} & names == {None}
