"""The recomputed fused rows agree with their separately checked parts."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from fleetlens.operators import attitude, obd, ticks
from fleetlens.plans.tick_jobs import fuse_sensor_clips, sensor_points
from fleetlens.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fused_rows_assemble_their_parts(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    imu, frames = read_table(spark, d, "imu"), read_table(spark, d, "can_frames")
    points = sensor_points(spark, d)
    got = fuse_sensor_clips(spark, d).toPandas().sort_values(["session_id", "timestamp_ns"]).reset_index(drop=True)

    counts = ticks.stream_tick_counts(imu, points, frames).toPandas()
    spine = pd.concat(
        [pd.DataFrame({"session_id": s, "tick": np.arange(g.tick.min(), g.tick.max() + 1)}) for s, g in counts.groupby("session_id")]
    )
    q = attitude.complementary_filter(imu).toPandas()
    lin = ticks.linear_acceleration(imu).toPandas()
    dens = ticks.lidar_forward_density(points).toPandas()[["session_id", "tick", "density"]]
    sig = obd.decode_obd(frames).toPandas()
    sig["tick"] = sig.timestamp_ns // 10_000_000
    sig = sig.sort_values(["session_id", "timestamp_ns", "seq"])
    held = {}
    for s in ("speed_mps", "rpm", "throttle_pct"):
        valid = sig[sig[s] > 0].groupby(["session_id", "tick"])[s].last().rename(s)
        held[s] = valid
    exp = spine.merge(q, on=["session_id", "tick"], how="left").merge(lin, on=["session_id", "tick"], how="left")
    exp = exp.merge(dens, on=["session_id", "tick"], how="left")
    for s, v in held.items():
        exp = exp.merge(v.reset_index(), on=["session_id", "tick"], how="left")
    exp = exp.sort_values(["session_id", "tick"]).reset_index(drop=True)
    for c in ("qw", "qx", "qy", "qz", "speed_mps", "rpm", "throttle_pct"):
        exp[c] = exp.groupby("session_id")[c].ffill()
    exp["qw"] = exp["qw"].fillna(1.0)
    exp = exp.fillna(0.0)
    heading = np.arctan2(2 * (exp.qw * exp.qz + exp.qx * exp.qy), 1 - 2 * (exp.qy ** 2 + exp.qz ** 2))
    exp["pos_x"] = (exp.speed_mps * np.cos(heading) * 0.01).groupby(exp.session_id).cumsum()
    exp["pos_y"] = (exp.speed_mps * np.sin(heading) * 0.01).groupby(exp.session_id).cumsum()

    assert len(got) == len(exp)
    assert (got.timestamp_ns.to_numpy() == ((exp.tick + 1) * 10_000_000).to_numpy()).all()
    pairs = {c: c for c in ("qw", "qx", "qy", "qz", "omega_x", "omega_y", "omega_z", "lin_accel_x", "lin_accel_y",
                             "lin_accel_z", "speed_mps", "rpm", "throttle_pct", "pos_x", "pos_y")}
    pairs["lidar_density_fwd"] = "density"
    for c, e in pairs.items():
        assert np.allclose(got[c].to_numpy(float), exp[e].to_numpy(float), rtol=1e-6, atol=1e-6), c
    assert (got.pos_z == 0).all()
    assert str(got.qw.dtype) == "float32" and str(got.pos_x.dtype) == "float64"
    assert not math.isnan(got.qw.sum())
