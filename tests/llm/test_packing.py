"""The number of sequences against a packer that tries every arrangement."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventflow.llm.packing import complete_bins, fillings


def fewest(lengths: list[int], capacity: int) -> int:
    lengths = sorted(lengths, reverse=True)
    best = len(lengths)

    def go(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for held in set(bins):
            if held + lengths[i] <= capacity:
                at = bins.index(held)
                go(i + 1, [*bins[:at], held + lengths[i], *bins[at + 1:]])
        go(i + 1, [*bins, lengths[i]])
    go(0, [])
    return best


def packed(lengths: list[int], capacity: int) -> int:
    counts = np.bincount(lengths, minlength=capacity + 1)
    plan = complete_bins(counts, capacity)
    held = np.zeros_like(counts)
    for sizes, times in plan:
        assert sum(sizes) <= capacity and times > 0
        for size in sizes:
            held[size] += times
    assert (held == counts).all()
    return sum(times for _, times in plan)


def test_a_filling_of_many_short_parts():
    assert packed([60, 59, 26, 20, 15, 10, 10], 100) == 2
    assert packed([60] * 1000 + [59] * 1000 + [29] * 1000 + [26] * 1000 + [12] * 1000 + [7] * 2000, 100) == 2000


@pytest.mark.parametrize("seed", range(8))
def test_as_few_sequences_as_any_arrangement(seed):
    pick = random.Random(seed)
    for _ in range(60):
        capacity = pick.choice([10, 20, 30, 100])
        longest = pick.choice([capacity, capacity // 2])
        lengths = [pick.randint(1, longest) for _ in range(pick.randint(1, 10))]
        assert packed(lengths, capacity) == fewest(lengths, capacity), lengths


def test_dominated_fillings_are_left_out():
    """20 may stand for 10 and 10, 15 for 10: what is set free is easier to place."""
    found = [f for f in fillings({20: 1, 15: 1, 10: 2, 4: 1}, 24, 24) if f is not None]
    assert found == [(20, 4)]


def test_nothing_to_pack():
    assert complete_bins(np.zeros(11, np.int64), 10) == []
