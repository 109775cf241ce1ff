"""Suffix arrays and common prefixes against sorting all suffixes."""

from __future__ import annotations

import numpy as np
import pytest

from branchflow.llm import suffixes


def common(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_random_texts(letters):
    rng = np.random.default_rng(letters)
    for _ in range(80):
        text = np.append(rng.integers(1, 1 + letters, rng.integers(1, 70)), 0).astype(np.uint8)
        ends = [text[i:].tobytes() for i in range(len(text))]
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=ends.__getitem__)
        shared = suffixes.common_prefixes(text, order, np.arange(len(text)), 80)
        assert [shared[b] for b in order[1:]] == [common(ends[a], ends[b]) for a, b in zip(order, order[1:], strict=False)]


def test_equal_beginnings_stay_together_up_to_the_depth():
    rng = np.random.default_rng(8)
    pieces = [rng.integers(1, 4, 60).astype(np.uint8) for _ in range(20)]
    text = np.concatenate([np.append(pieces[i], 0) for i in rng.integers(0, 20, 200)]).astype(np.uint8)
    order = suffixes.suffix_array(text, 30)
    starts = [text[i : i + 30].tobytes() for i in order if 0 not in text[i : i + 30] and i + 30 <= len(text)]
    assert sum(a != b for a, b in zip(starts, starts[1:], strict=False)) + 1 == len(set(starts))
