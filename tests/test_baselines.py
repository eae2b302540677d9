"""Quartiles from merged daily sketches lie within the allowed ranks of all values."""

from __future__ import annotations

import datetime as dt
import random

from tradelens.operators import baselines


def test_quartiles_of_the_last_three_months(spark):
    draw = random.Random(4)
    rows, start = [], dt.datetime(2025, 1, 1)
    for k in range(12000):
        day = start + dt.timedelta(days=draw.choice([*range(0, 150), 240]), minutes=draw.randrange(1440))
        closed = draw.choice([None, day + dt.timedelta(minutes=draw.randrange(1, 500))])
        rows.append((1 + (k % 40 == 0), "a", k, "X", day, day.date(), closed, 1.0, draw.choice([None, draw.choice([0.5, 1.0, draw.random()])])))
    rows.append((3, "a", 0, "X", None, None, None, 1.0, 1.0))
    typed = spark.createDataFrame(
        rows,
        "trader_id long, source_file string, source_row long, symbol string, open_time timestamp_ntz, "
        "open_date date, close_time timestamp_ntz, profit double, risk_pct double",
    )
    months = {(r[0], r[5].replace(day=1)) for r in rows if r[5]}
    active = spark.createDataFrame(sorted(months), "trader_id long, month date")
    found = baselines.recent_baselines(baselines.daily_summaries(typed), active).collect()
    assert {(r.trader_id, r.month) for r in found} == months and len(found) == 3 * len(months)
    large = 0
    for r in found:
        if r.metric == "gap_min":
            continue
        number = r.month.year * 12 + r.month.month
        own = [x for x in rows if x[0] == r.trader_id and x[5] and 1 <= number - x[5].year * 12 - x[5].month <= 3]
        values = [x[8] if r.metric == "risk_pct" else x[6] and (x[6] - x[4]).total_seconds() / 60 for x in own]
        values = sorted(v for v in values if v is not None)
        assert r.n == len(values)
        large += len(values) > 3 * baselines.SKETCH_SIZE
        for name, p in baselines.QUARTILES.items():
            if not values:
                assert r[name] is None
                continue
            ranks = [i for i, v in enumerate(values, 1) if abs(v - r[name]) < 1e-9]
            slack = max(0.01 * len(values), 1)
            assert any(abs(i - p * len(values)) <= slack for i in ranks), (r, p)
    assert large
