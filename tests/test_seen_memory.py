"""Test that long seen-item lists are not duplicated in a search task's memory."""

import numpy as np
import pyarrow as pa

from affinity.kernels.products import best_products
from tests.memory import measure_peak_memory


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def test_seen_items_are_masked_in_small_user_batches():
    rng = np.random.default_rng(0)
    users, items = (rng.normal(size=(n, 8)) for n in (1000, 5000))
    seen = np.argsort(rng.random((len(users), len(items))))[:, :4000].astype(np.int32)
    probes, shard = (
        {
            "id": np.arange(len(vectors), dtype=np.int32),
            "factors": to_list_array(vectors),
        }
        for vectors in (users, items)
    )
    probes |= {"seen": to_list_array(seen), "floor": np.full(len(users), -np.inf)}
    top_items, peak_bytes = measure_peak_memory(
        best_products, pa.table(probes), pa.table(shard), 5, 9
    )

    scores = users @ items.T
    np.put_along_axis(scores, seen, -np.inf, axis=1)
    assert (
        top_items["candidate_id"].to_pylist()
        == np.argsort(-scores)[:, :5].ravel().tolist()
    )
    assert peak_bytes < seen.nbytes
