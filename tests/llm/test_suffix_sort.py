"""Induced suffix sorting against plain sorting."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from eventflow.llm.suffix_sort import LONGEST, SuffixSort


def _common(a: bytes, b: bytes) -> int:
    return len(os.path.commonprefix([a, b]))


@pytest.mark.parametrize("memory", [1 << 20, 20], ids=["held", "written"])
@settings(max_examples=150, deadline=None)
@given(st.one_of(st.text("ab\0", max_size=80).map(str.encode), st.binary(max_size=60)), st.integers(1, 4))
@example(b"", 1)
@example(b"\0", 400)
@example(b"a long passage, repeated; ", 30)
def test_order_and_common_prefixes(tmp_path_factory, memory, text, times):
    data = text * times
    folder = tmp_path_factory.mktemp("queues")
    runs = list(SuffixSort(data, LONGEST, f"file:{folder}", memory))
    places = np.concatenate([p for p, _ in runs]).tolist() if runs else []
    common = np.concatenate([c for _, c in runs]).tolist() if runs else []
    heads = [data[i:i + LONGEST] for i in places]
    assert sorted(places) == list(range(len(data)))
    assert heads == sorted(heads, reverse=True)
    assert common == [0, *map(_common, heads, heads[1:])][:len(data)]
    assert not list(folder.iterdir())  # what was written is read and removed
