"""Attitude stepped in blocks equals one pass over the session, on made-up ticks."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import attitude

TYPES = "session_id long, tick long, used long, dw double, dx double, dy double, dz double, tw double, tx double, ty double, tz double"


def _ticks(session, ticks, seed, upside_down=False):
    """Random small turns and tilts; some ticks lack rotation or tilt."""
    rng, rows = np.random.default_rng(seed), []
    for i, tick in enumerate(ticks):
        turn = rng.normal(0, 0.02, 3)
        pitch, roll = rng.normal(0, 0.1, 2)
        target = [math.cos(pitch) * math.cos(roll), math.cos(pitch) * math.sin(roll), math.sin(pitch) * math.cos(roll), -math.sin(pitch) * math.sin(roll)]
        if upside_down and i == 0:
            rows.append((session, tick, 1, -1.0, 0.001, 0.0, 0.0, *[None] * 4))
        else:
            rows.append((session, tick, int(rng.random() > 0.1), 1.0, *turn.tolist(), *(target if rng.random() > 0.05 else [None] * 4)))
    return rows


@pytest.mark.parametrize("block_ticks", [300, 2000])
def test_blocks_agree_with_one_pass(spark, block_ticks):
    rows = _ticks(1, [*range(5, 3000), *range(9000, 9800)], 1) + _ticks(2, range(-700, 2500), 2, upside_down=True) + _ticks(3, [70], 3)
    found = attitude.attitude_from_ticks(spark.createDataFrame(rows, TYPES), block_ticks=block_ticks).toPandas()
    scan = attitude.attitude_scan(attitude.ALPHA)
    table = pd.DataFrame(rows, columns=[c.split()[0] for c in TYPES.split(", ")])
    expected = pd.concat([t for s, part in table.groupby("session_id") for t in scan((s,), iter([part]))])
    keys = ["session_id", "tick"]
    both = [t.sort_values(keys)[[*keys, "qw", "qx", "qy", "qz"]].to_numpy(float) for t in (found, expected)]
    assert both[0].shape == both[1].shape and np.abs(both[0] - both[1]).max() < 1e-9


def test_no_ticks(spark):
    assert attitude.attitude_from_ticks(spark.createDataFrame([], TYPES).where(F.lit(True))).count() == 0
