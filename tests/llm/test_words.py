"""Test batched word hashing against tokenizing each text individually."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import first_occurrence_mask
from tillhouse.llm.batches import iter_text_slices
from tillhouse.llm.words import Words, word_hashes

TEXTS = st.lists(st.text("abABéÉ7 .-\n🌿", max_size=30), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_offsets_match_regex_and_hashes_are_unique_per_lowercase_word(texts):
    words = Words(texts)
    matches = [
        (n, m) for n, text in enumerate(texts) for m in re.finditer(r"\w+", text)
    ]
    word_indices = np.arange(len(words))
    offsets = (
        words.within_text(word_indices, positions)
        for positions in (words.starts, words.ends)
    )
    assert list(zip(words.text_of, *offsets)) == [
        (n, *match.span()) for n, match in matches
    ]
    lowercase_words = [match[0].lower() for _, match in matches]
    assert list(words.hashes) == list(word_hashes(lowercase_words))
    assert len(set(words.hashes)) == len(set(lowercase_words))


def test_ideographs_are_separate_words_and_ngrams_do_not_span_texts():
    words = Words(["山水 a", "", "b c"])
    assert list(words.bounds) == [0, 3, 3, 5]
    assert list(words.ngrams(2)[0]) == [0, 1, 3]
    assert len(words.ngrams(9)[0]) == 0


def test_first_occurrence_mask_is_computed_per_group():
    group_ids = np.array([0, 0, 0, 1, 1])
    hashes = np.array([5, 6, 5, 5, 5], np.uint64)
    assert list(first_occurrence_mask(group_ids, hashes)) == [
        True,
        True,
        False,
        True,
        False,
    ]


def test_slices_keep_texts_intact_and_replace_invalid_utf8():
    raw = pa.array([b"a" * 25, None, b"bc", b"\xff", b"d" * 9, b"e"])
    slices = [texts for _, texts in iter_text_slices(raw.view(pa.string()), limit=10)]
    assert slices == [["a" * 25], ["", "bc"], ["�", "d" * 9], ["e"]]
