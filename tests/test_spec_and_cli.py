"""The cleaning chain follows a FleetSpec with other column names; the command line writes a job's result."""

from __future__ import annotations

import datetime as dt
import os

from anemo.__main__ import main
from anemo.operators.spec import FleetSpec
from anemo.plans.cleaning import clean_readings

T0 = dt.datetime(2024, 5, 1)


def test_chain_follows_a_renamed_spec(spark):
    spec = FleetSpec(
        entity="device",
        time="at",
        arrival="landed",
        source="origin",
        speed="v",
        power="p",
        direction="heading",
        day="day",
    )
    rows = [(T0 + dt.timedelta(hours=h), 1, 5.0 + h % 3, 10 * h, 1.0 + h % 2, "o", T0) for h in range(6) if h != 3]
    rows.append((T0 + dt.timedelta(hours=1), 1, 99.0, 10, 9.0, "o", T0 + dt.timedelta(days=1)))
    df = spark.createDataFrame(rows, "at timestamp, device long, v double, heading int, p double, origin string, landed timestamp")
    run = clean_readings(df, spec=spec)
    out = {r["at"]: r for r in run.full.collect()}
    assert len(out) == 6
    gap = out[T0 + dt.timedelta(hours=3)]
    assert gap["is_missing_record"] and gap["v_imputed"] and gap["heading_clean"] == 20
    assert out[T0 + dt.timedelta(hours=1)]["v"] == 6.0


def test_command_line_writes_the_result(spark, sf_tiny, scratch_dir):
    target = os.path.join(scratch_dir, "late")
    main(["late_arrivals", sf_tiny, target])
    assert spark.read.parquet(target).count() > 0
