"""Test that a matching task indexes its shard once and retains only the index in memory."""

import pyarrow as pa

from affinity.functions.scoring import ScoringConfig
from affinity.kernels.matches import ProfileIndex, best_matches
from tests.memory import measure_peak_memory, generate_random_profiles


def test_index_is_reused_across_subject_batches():
    subjects = generate_random_profiles(30, 10, 5000)
    candidates = generate_random_profiles(36_000, 10, 5000)
    index = ProfileIndex(candidates.to_batches(10_000))
    batches = (subjects[start : start + 10] for start in range(0, 30, 10))
    results, peak_bytes = zip(
        *(
            measure_peak_memory(best_matches, batch, index, ScoringConfig(), 50)
            for batch in batches
        )
    )
    assert pa.concat_tables(results) == best_matches(
        subjects, candidates, ScoringConfig(), 50
    )
    assert max(peak_bytes[1:]) < candidates.nbytes / 2


def test_index_does_not_retain_input_profiles():
    baseline_bytes = pa.total_allocated_bytes()
    index = ProfileIndex(generate_random_profiles(20_000, 10, 100).to_batches(10_000))
    assert pa.total_allocated_bytes() - baseline_bytes < 2 * index.candidates.ids.nbytes
