"""Allan deviation of long runs against its definition, whatever the blocks."""

import numpy as np
import pytest

from fleetlens.operators.gyro_noise import allan_deviation
from tests.builders import table

SPEED_ZERO = bytes([4, 0x41, 0x0D, 0])


@pytest.mark.parametrize("short_levels,block", [(0, 2), (2, 8), (3, 1000)])
def test_blocks_and_strides_equal_the_definition(spark, tmp_path, short_levels, block):
    random = np.random.default_rng(11)
    runs = [random.normal(0, 0.01, n).astype("float32") for n in (64, 1, 37, 3)]
    rows, t = [], 1_000_000
    for run in runs:
        for rate in run:
            rows.append({"seq": len(rows), "timestamp_ns": t, "gyro_x": float(rate), "gyro_z": 2 * float(rate)})
            t += 1_000_000
        t += 10_000_000  # with the step above, too long for a run to go on
    frames = [{"seq": i, "timestamp_ns": at, "data": SPEED_ZERO} for i, at in enumerate((0, t))]
    got = {r.m: r for r in allan_deviation(table(spark, "imu", rows), table(spark, "can_frames", frames), str(tmp_path), short_levels, block).collect()}
    assert sorted(got) == [1, 2, 4, 8, 16, 32]
    for m, r in got.items():
        d = [np.mean(x[i + m : i + 2 * m], dtype=float) - np.mean(x[i : i + m], dtype=float) for x in runs for i in range(len(x) - 2 * m + 1)]
        assert r.windows == len(d) and r.tau_s == pytest.approx(m / 1000)
        assert (r.adev_x, r.adev_y, r.adev_z) == pytest.approx((np.sqrt(np.mean(np.square(d)) / 2), 0, 2 * np.sqrt(np.mean(np.square(d)) / 2)))
