"""Same-route pairs against the definition, and what a search of the stored tracks reads."""

import glob
import itertools
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlens.operators.routes import frechet_within
from fleetlens.plans import track_jobs
from fleetlens.sources.tables import read_table
from fleetlens.sources.track_store import write_by_place
from tests.builders import table


def frechet_by_definition(a, b):
    """Fills the whole table of smallest distances."""
    apart = np.hypot(*(np.array(a)[:, None, :] - np.array(b)[None, :, :]).transpose(2, 0, 1))
    best = np.full((len(a) + 1, len(b) + 1), np.inf)
    best[0, 0] = 0
    for i, j in itertools.product(range(len(a)), range(len(b))):
        best[i + 1, j + 1] = max(apart[i, j], min(best[i, j], best[i, j + 1], best[i + 1, j]))
    return best[-1, -1]


def test_distance_of_random_walks_equals_the_definition():
    random = np.random.default_rng(5)
    for _ in range(300):
        a, b = [random.normal(0, 1, (random.integers(1, 12), 2)).cumsum(axis=0) for _ in range(2)]
        expected, most = frechet_by_definition(a, b), random.uniform(0.5, 6)
        got = frechet_within(a.tolist(), b.tolist(), most)
        assert got == pytest.approx(expected) if expected <= most else got is None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_no_pair_of_drives_is_missing(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    drives = defaultdict(dict)
    for r in read_table(spark, data_dir, "drive_tracks").collect():
        if np.isfinite([r.pos_x, r.pos_y]).all():
            drives[r.depot_id, r.session_id][r.timestamp_ns, r.seq] = (r.pos_x, r.pos_y)
    tracks = {key: [p for _, p in sorted(rows.items())] for key, rows in drives.items()}
    expected = {}
    for (a, b) in itertools.combinations(sorted(tracks), 2):
        if a[0] == b[0] and (d := frechet_by_definition(tracks[a], tracks[b])) <= 50:
            expected[a[0], a[1], b[1]] = d
    got = {tuple(r)[:3]: r.distance_m for r in track_jobs.same_route_drives(spark, data_dir).collect()}
    assert expected and got == pytest.approx(expected)


def test_drives_without_positions_are_in_no_pair(spark, tmp_path):
    rows = [{"session_id": s, "seq": 1, "timestamp_ns": 1, "pos_x": x} for s, x in ((1, 0.0), (2, 50.0), (3, float("nan")), (4, 50.1), (5, None))]
    table(spark, "drive_tracks", rows).write.parquet(f"{tmp_path}/drive_tracks.parquet")
    pairs = track_jobs.same_route_drives(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in pairs) == [(1, 1, 2, 50.0), (1, 2, 4, pytest.approx(0.1))]


def test_search_by_place_and_day_reads_few_row_groups(spark, data_root, tmp_path):
    source = read_table(spark, os.path.join(data_root, "sf0.1"), "drive_tracks")
    write_by_place(source, f"{tmp_path}/tracks", rows_per_group=100)
    groups = []
    for path in glob.glob(f"{tmp_path}/tracks/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        for g in range(meta.num_row_groups):
            stats = {n: meta.row_group(g).column(i).statistics for i, n in enumerate(names)}
            groups.append({n: (s.min, s.max) if s is not None and s.has_min_max else None for n, s in stats.items()})
    assert len(groups) >= 100

    def share_read(search):
        return np.mean([all(g[c] is None or (g[c][0] <= hi and g[c][1] >= lo) for c, (lo, hi) in search.items()) for g in groups])

    rows = source.where("recorded_at is not null and not isnan(pos_x)").toPandas()
    day = rows.recorded_at.dt.tz_localize("UTC").dt.floor("D")
    for r, d in [(rows.iloc[i], day.iloc[i]) for i in np.random.default_rng(3).integers(0, len(rows), 200)]:
        place = {"depot_id": (r.depot_id, r.depot_id), "pos_x": (r.pos_x - 100, r.pos_x + 100), "pos_y": (r.pos_y - 100, r.pos_y + 100)}
        assert share_read(place) <= 2 / 3
        there = (rows.depot_id == r.depot_id) & rows.pos_x.between(*place["pos_x"]) & rows.pos_y.between(*place["pos_y"]) & (day == d)
        if there.mean() < 0.01:
            assert share_read({**place, "recorded_at": (d, d + np.timedelta64(1, "D"))}) <= 1 / 4
