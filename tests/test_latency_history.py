"""Latency by period against exact ranks, however sessions were uploaded."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetlens.plans import health_jobs


def _expected(folder):
    log = pq.read_table(f"{folder}/metrics_log.parquet").to_pandas().drop_duplicates(["session_id", "seq"])
    reports = pq.read_table(f"{folder}/boot_sessions.parquet").to_pandas().dropna(subset=["boot_epoch_ns"])
    boot = reports.sort_values(["reported_at", "boot_epoch_ns"]).groupby("session_id").boot_epoch_ns.last()
    log = log[(log.metric == "latency_ns") & log.value.notna() & log.session_id.isin(boot.index)]
    day = pd.to_datetime((log.session_id.map(boot).astype("int64") + log.timestamp_ns) // 1000, unit="us").dt.floor("D")
    starts = {"day": day, "week": day - pd.to_timedelta(day.dt.weekday, unit="D"), "month": day.dt.to_period("M").dt.start_time}
    return {(name, first.date()): part.to_numpy(np.int64) for name, by in starts.items() for first, part in log.value.groupby(by)}


def _check(rows, folder):
    expected = _expected(folder)
    assert {(r.period, r.first_day) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        values = expected[r.period, r.first_day]
        assert (r.samples, r.max_ns, r.over_budget) == (len(values), values.max(), (values > 10_000_000).sum())
        for p, v in ((0.5, r.p50_ns), (0.95, r.p95_ns), (0.99, r.p99_ns)):
            assert v in values and (values <= v).mean() >= p - 0.01 and (values >= v).mean() >= 0.99 - p


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_percentiles_keep_their_rank(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    _check(health_jobs.latency_by_period(spark, folder).collect(), folder)
