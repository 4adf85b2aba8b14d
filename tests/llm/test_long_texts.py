"""Very long texts without pauses are encoded like any other."""

from __future__ import annotations

import numpy as np
import pytest

from eventflow.llm import byte_bpe


@pytest.mark.parametrize("char", [" ", "\n", "\u3000", "a", "!"])
def test_millions_of_one_character(char):
    path = byte_bpe.default_rank_file()
    encoding = byte_bpe.load_encoding(path)
    for text in (f"so{char * 150_000}x{char * 120_000}", char * 150_000 + "\n1", f" {char * 130_000} a  b"):
        assert byte_bpe.text_ids(text, path).tolist() == encoding.encode_ordinary(text)
    text = f"so{char * 5_000_000}\n x"
    assert encoding.decode_bytes(byte_bpe.text_ids(text, path).tolist()) == text.encode()


def test_a_long_text_in_a_table(spark):
    text = "before" + " " * 2_000_000 + "after"
    found = byte_bpe.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), decoded=True).first()
    assert found["decoded"] == text.encode()
    assert (byte_bpe.ids_of(found["ids"]) == byte_bpe.text_ids(text, byte_bpe.default_rank_file())).all()
    assert isinstance(byte_bpe.ids_of(found["ids"]), np.ndarray)
