"""Blocked ordered scans equal plain per-key scans, whatever the block size (generated rows)."""

import math

import numpy as np
import pandas as pd
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.time import block_of
from fleetlens.operators import attitude, scans
from tests.builders import table

ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-50, 50), st.one_of(st.none(), st.integers(-5, 9))),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def _frame(spark, rows, block):
    df = spark.createDataFrame(rows, "k long, t long, v long")
    return df.withColumn("block", block_of("t", block))


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"]).reset_index(drop=True)
    g = pdf.groupby("k")["v"]
    pdf["sum"] = g.transform(lambda s: s.astype(float).fillna(0).cumsum().where(s.notna().cumsum() > 0))
    pdf["ffill"] = g.ffill()
    pdf["bfill"] = g.bfill()
    pdf["prev"] = g.shift(1)
    pdf["maxb"] = g.transform(lambda s: s.shift(1).expanding().max())
    return pdf


def _col(df, name):
    return [None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in df[name].tolist()]


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(rows=ROWS, block=st.integers(1, 30))
def test_blocked_scans_match_plain_scans(spark, rows, block):
    df = _frame(spark, rows, block)
    out = scans.running_sum(df, ["k"], ["t"], "block", {"sum": "v"})
    out = scans.fill_forward(out, ["k"], ["t"], "block", {"ffill": "v"})
    out = scans.fill_forward(out, ["k"], ["t"], "block", {"bfill": "v"}, descending=True)
    out = scans.previous_value(out, ["k"], ["t"], "block", {"prev": "v"})
    out = scans.running_max_before(out, ["k"], ["t"], "block", {"maxb": "v"})
    got = out.orderBy("k", "t").toPandas()
    exp = _expected(rows)
    assert got[["k", "t"]].values.tolist() == exp[["k", "t"]].values.tolist()
    for c in ("sum", "ffill", "bfill", "prev", "maxb"):
        assert _col(got, c) == _col(exp, c), c


def test_attitude_is_independent_of_other_sessions_and_of_row_order(spark):
    rows = []
    for session, rate in ((1, 0.3), (2, -0.2)):
        for i in range(600):
            rows.append({"session_id": session, "seq": i, "timestamp_ns": i * 1_000_000 + (i % 3) * 1000,
                         "gyro_z": rate, "gyro_x": 0.01 * (i % 7), "accel_x": 0.2})
    both = table(spark, "imu", rows)
    alone = table(spark, "imu", [r for r in rows if r["session_id"] == 1])
    shuffled = both.repartition(5).orderBy(F.rand(seed=11))
    a = attitude.complementary_filter(both).where("session_id = 1").orderBy("tick").toPandas()
    b = attitude.complementary_filter(alone).orderBy("tick").toPandas()
    c = attitude.complementary_filter(shuffled).where("session_id = 1").orderBy("tick").toPandas()
    assert np.allclose(a[["qw", "qx", "qy", "qz"]], b[["qw", "qx", "qy", "qz"]], atol=1e-12)
    assert np.allclose(a[["qw", "qx", "qy", "qz"]], c[["qw", "qx", "qy", "qz"]], atol=1e-12)
    assert a.tick.tolist() == list(range(int(a.tick.min()), int(a.tick.max()) + 1))
    norms = np.sqrt((a[["qw", "qx", "qy", "qz"]] ** 2).sum(axis=1))
    assert np.allclose(norms, 1.0, atol=1e-12)
