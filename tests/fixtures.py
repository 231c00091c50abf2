"""Small hand-built readings for golden and edge-case tests."""

import datetime as dt

from gridlens.sources.tables import READINGS_SCHEMA, clean_values

T0 = dt.datetime(2024, 1, 1)


def readings_df(spark, rows):
    """rows: (meter_id, ts, consumption, injection[, quality, received_at])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 4:
            r = r + ("A", r[1] + dt.timedelta(hours=1))
        full.append(r)
    return clean_values(spark.createDataFrame(full, READINGS_SCHEMA))


def ramp_rows(meter=1):
    """Friday 2024-01-05: consumption s in slot s, injection 1 in hours 10-13;
    Saturday 2024-01-06: consumption 2 s, injection 0."""
    rows = []
    for day, factor in ((dt.datetime(2024, 1, 5), 1.0), (dt.datetime(2024, 1, 6), 2.0)):
        for s in range(96):
            ts = day + dt.timedelta(minutes=15 * s)
            inj = 1.0 if (factor == 1.0 and 10 <= ts.hour <= 13) else 0.0
            rows.append((meter, ts, factor * s, inj))
    return rows


def series_rows(values, meter=1, start=dt.datetime(2024, 1, 1), step_minutes=15, injection=0.0):
    return [
        (meter, start + dt.timedelta(minutes=step_minutes * k), None if v is None else float(v), injection)
        for k, v in enumerate(values)
    ]
