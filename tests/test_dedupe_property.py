"""Dedupe equals a brute-force first-by-order on random rows with ties, nulls and NaN."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from anemo.operators import timeline
from anemo.sources.tables import READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1)
values = st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, -1.0, float("nan")]))
rows = st.lists(
    st.tuples(
        st.integers(0, 2),  # hour
        st.integers(1, 2),  # turbine
        values,
        st.one_of(st.none(), st.sampled_from([0, 90, 359])),
        values,
        st.sampled_from(["a", "b"]),
        st.integers(0, 2),  # arrival minute
    ),
    min_size=1,
    max_size=25,
)


def _key(v):
    # nulls last, NaN above every number
    if v is None:
        return (2, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0.0)
    return (0, v)


def _norm(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_dedupe_matches_brute_force(spark, data):
    records = [
        (T0 + dt.timedelta(hours=h), t, ws, wd, po, f, T0 + dt.timedelta(days=1, minutes=m)) for h, t, ws, wd, po, f, m in data
    ]
    df = spark.createDataFrame(records, READINGS_SCHEMA).repartition(3)
    got = sorted(_norm(tuple(r)) for r in timeline.dedupe_readings(df).collect())
    best = {}
    for r in records:
        k = (r[1], r[0])
        order = (r[6], r[5], _key(r[2]), _key(r[3]), _key(r[4]))
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    expected = sorted(_norm((r[0], r[1], r[2], r[3], r[4], r[5], r[6])) for _, r in best.values())
    assert got == expected
