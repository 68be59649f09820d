"""Rhythm and sleep habits against plain Python, on minutes made up here and on a test study."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from pulsegrid.operators import rhythm as R
from pulsegrid.operators import sleep as W
from pulsegrid.operators.dedupe import kept_samples
from pulsegrid.plans import rhythm, samples
from pulsegrid.sources.tables import device_samples

MIN = 60_000


def close(got, want):
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key], rel=1e-7, abs=1e-9, nan_ok=True), key


def test_regular_sleep_of_two_nights(spark):
    # Two made-up days from noon on: sleep from 23:00 to 07:00, then from 00:00 to 08:00.
    asleep = [*range(11 * 60, 19 * 60), *range(36 * 60, 44 * 60)]
    rows = [("A", k * MIN, "sleep" if k in asleep else "wake") for k in range(48 * 60)] + [("B", 0, "sleep"), ("B", 1440 * MIN, "nonwear"), ("B", 2880 * MIN, "sleep")]
    got = R.sleep_regularity(spark.createDataFrame(rows, "participant_id string, minute_ms long, state string")).collect()
    assert {r.participant_id: tuple(r[1:]) for r in got} == {"A": (1440, 1320, 200 * 1320 / 1440 - 100), "B": (0, 0, None)}


def test_rhythm_of_made_up_days(spark):
    first, rng = date(2024, 3, 9), np.random.default_rng(3)
    x = {("A", d, h): float(rng.integers(0, 90)) for d in range(4) for h in range(24) if (d, h) not in {(1, 2), (2, 23)}}
    x |= {("B", 0, h): 5.0 for h in range(24)} | {("C", 0, 3): 1.0, ("C", 0, 4): 2.0}
    rows = [(p, first + timedelta(d), h, True, v + e) for (p, d, h), v in x.items() for e in (-1.0, 1.0)] + [("A", first, 5, False, 900.0), ("D", first, 5, True, None)]
    got = {r.participant_id: r for r in R.rest_activity_rhythm(spark.createDataFrame(rows, "participant_id string, date date, hour int, wear boolean, zc double")).collect()}
    assert set(got) == {"A", "B", "C"}
    own = {24 * d + h: v for (p, d, h), v in x.items() if p == "A"}
    day = [np.mean([v for k, v in own.items() if k % 24 == h]) for h in range(24)]
    mean, v = np.mean(list(own.values())), np.var(list(own.values()))
    means = lambda width: [np.mean([day[(h + k) % 24] for k in range(width)]) for h in range(24)]
    l5, m10 = means(5), means(10)
    assert tuple(got["A"][1:]) == pytest.approx((
        len(own), np.mean([(d - mean) ** 2 for d in day]) / v, np.mean([(own[k] - own[k - 1]) ** 2 for k in own if k - 1 in own]) / v,
        min(l5), int(np.argmin(l5)), max(m10), int(np.argmax(m10)), (max(m10) - min(l5)) / (max(m10) + min(l5))))
    assert tuple(got["B"][1:]) == (24, None, None, 5.0, 0, 5.0, 0, 0.0)
    assert tuple(got["C"][1:]) == (2, 1.0, 4.0, None, None, None, None, None)


def test_next_day_on_a_study(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    nights, levels = defaultdict(list), defaultdict(list)
    for r in samples.plausible_samples(spark, root).filter("data_type = 'garmin-device-stress' AND unixTimestampInMs IS NOT NULL").collect():
        levels[r.participant_id, r.unixTimestampInMs // MIN * MIN].append(r.value)
    for r in W.minute_states(kept_samples(device_samples(spark, root)), spark, "local").collect():
        nights[r.participant_id, r.monitoring_date].append(r)
    points = defaultdict(lambda: defaultdict(list))
    for (person, _), rows in nights.items():
        asleep = [r.minute_ms for r in rows if r.state == "sleep"]
        after = [r for r in rows if asleep and r.state == "wake" and r.minute_ms > max(asleep)]
        for name, values in {"heart_rate": [r.hr for r in after if r.hr is not None], "movement": [r.zc for r in after if r.zc is not None],
                             "stress": [v for r in after for v in levels[person, r.minute_ms]]}.items():
            if values:
                points[name][person].append((len(asleep), np.mean(values)))
    want = {}
    for name, people in points.items():
        used = [np.array(p) - np.mean(p, axis=0) for p in people.values() if len(p) > 1]
        x, y = np.concatenate(used).T
        slope = x @ y / (x @ x)
        want[name] = (len(x), len(used), slope, np.sqrt((y @ y - slope * (x @ y)) / (len(x) - len(used) - 1) / (x @ x)), x @ y / np.sqrt((x @ x) * (y @ y)))
    assert len(want) == 3
    close({r.outcome: tuple(r[1:]) for r in rhythm.sleep_next_day(spark, root).collect()}, want)


def test_next_day_without_nights(spark):
    none = spark.createDataFrame([("A", 1.0, 2.0, None, None)], "participant_id string, sleep_min double, hr double, zc double, stress double")
    for nights in (none, none.limit(0)):
        assert sorted(tuple(r) for r in R.sleep_next_day(nights).collect()) == [(name, 0, 0, None, None, None) for name in ("heart_rate", "movement", "stress")]
