"""OBD-II decoding agrees with a plain Python decoder on generated frames."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from fleetlens.operators import obd
from tests.builders import table

FRAMES = st.lists(
    st.tuples(
        st.sampled_from([0x7E8, 0x7E9, 0x7DF, 0x800007E8, 0x400007E8, 0x123]),
        st.integers(0, 9),
        st.lists(st.integers(0, 255), max_size=8).map(bytes),
        st.sampled_from([0x41, 0x7F, 0x42]),
        st.sampled_from([0x0D, 0x0C, 0x11, 0x05]),
    ),
    min_size=1,
    max_size=30,
)


def _decode(can_id, dlc, data):
    """Straightforward decoder: bytes from 0, missing bytes read as 0."""
    b = list(data) + [0] * 8
    if (can_id & 0x1FFFFFFF) != 0x7E8 or dlc < 3 or b[1] != 0x41 or b[2] not in (0x0D, 0x0C, 0x11):
        return None
    a, bb = b[3], b[4]
    return (b[2], a / 3.6 if b[2] == 0x0D else 0.0, (256 * a + bb) / 4 if b[2] == 0x0C else 0.0,
            100 * a / 255 if b[2] == 0x11 else 0.0)


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(frames=FRAMES)
def test_decode_matches_plain_decoder(spark, frames):
    rows = []
    for i, (can_id, dlc, payload, mode, pid) in enumerate(frames):
        data = bytearray(payload)
        if len(data) > 1:
            data[1] = mode
        if len(data) > 2:
            data[2] = pid
        rows.append({"seq": i, "timestamp_ns": i, "can_id": can_id, "dlc": dlc, "data": bytes(data)})
    got = {r.seq: (r.pid, r.speed_mps, r.rpm, r.throttle_pct) for r in obd.decode_obd(table(spark, "can_frames", rows)).collect()}
    want = {r["seq"]: _decode(r["can_id"], r["dlc"], r["data"]) for r in rows}
    want = {k: v for k, v in want.items() if v is not None}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][0] == v[0]
        assert all(abs(x - y) < 1e-9 for x, y in zip(got[k][1:], v[1:]))
