import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.arrays import span_hashes
from quayside.llm.shards import RecordType
from quayside.llm.words import ALPHANUMERIC, split_words, text_slices
from tests.llm.corpora import split_into_words

TEXTS = st.lists(
    st.none() | st.text("aAbz09 \t\n\r\x00.,éÉ東", max_size=40), max_size=8
)


@given(TEXTS, st.integers(0, 3))
@settings(deadline=None, database=None)
def test_split_words_matches_reference_and_hashes_consistently(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:], lower=True)
    expected = [split_into_words(text, lower=True) for text in texts[offset:]]
    flat_words = [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    assert words.joined().to_pylist() == [b" ".join(text) for text in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_alphanumeric_words(texts):
    actual = (
        split_words(pa.array(texts, pa.string()), ALPHANUMERIC).values().to_pylist()
    )
    assert actual == re.findall(
        rb"[0-9A-Za-z\x80-\xff]+", " ".join(filter(None, texts)).encode()
    )


def test_span_hash_is_independent_of_offset():
    values = np.array([5, 6, 7, 5, 6, 7, 6, 5], np.uint64)
    first, _, _, second, _, _, swapped = span_hashes(values, np.arange(7), 2)
    assert first == second != swapped


def test_slices_cover_all_texts_and_stay_near_target_size():
    texts = pa.array(["x" * 30] * 10 + [None, "y" * 500, ""])
    slices = list(text_slices(texts, 100))
    assert [text for text_slice in slices for text in texts[text_slice]] == list(texts)
    assert max(len(texts[text_slice]) for text_slice in slices) <= 4


def test_records_are_routed_to_destinations_in_order():
    record_type = RecordType("numbers", value="i8")
    packets = record_type.send(
        7, np.array([2, 0, 2, 300]), value=np.array([10, 11, 12, 13])
    )
    assert packets["to"].to_pylist() == [0, 2, 300]
    records, senders = record_type.read(packets)
    assert records["value"].tolist() == [11, 10, 12, 13]
    assert senders.tolist() == [7] * 4
