import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pumpcast.llm.runs import delta_encode_runs, delta_decode_runs


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1)), st.integers(0, 3)
)
def test_delta_encoding_round_trips_after_slicing_and_reordering(runs, offset):
    encoded = delta_encode_runs(
        np.array(sum(runs, []), np.int64), np.array(list(map(len, runs)), np.int64)
    )
    assert delta_decode_runs(pa.chunked_array([encoded[offset:]])).tolist() == sum(
        runs[offset:], []
    )
    assert delta_decode_runs(
        pa.chunked_array([encoded[offset:], encoded[:offset]])
    ).tolist() == sum(runs[offset:] + runs[:offset], [])
