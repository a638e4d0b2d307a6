import numpy as np
import pytest

from gaugeflow.llm.arrays import chain, distinct, argsort_hashes
from gaugeflow.llm.texts import Words
from tests.llm.support import generate_text


@pytest.mark.parametrize("n_hashes", [0, 1, 255, 256, 65_535, 65_536, 100_000])
@pytest.mark.parametrize("bound", [7, 2**20, 2**64])
def test_hashes_sort_correctly_when_only_low_bits_differ(n_hashes, bound):
    hashes = np.random.default_rng(0).integers(bound, size=n_hashes, dtype=np.uint64)
    assert np.array_equal(argsort_hashes(hashes), np.argsort(hashes, kind="stable"))
    assert all(
        map(np.array_equal, distinct(hashes), np.unique(hashes, return_inverse=True))
    )


def test_hashes_are_independent_of_batching():
    texts = [
        f"{generate_text(seed, 3000)} {'y' * 60}{seed}".encode() for seed in range(12)
    ]
    per_text_hashes = [Words([text]).hashes() for text in texts]
    batch_hashes = Words(texts).hashes()
    assert np.array_equal(batch_hashes, np.concatenate(per_text_hashes))
    assert np.array_equal(
        chain(batch_hashes, batch_hashes),
        np.concatenate([chain(hashes, hashes) for hashes in per_text_hashes]),
    )
