import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmap.llm.batches import pieces
from cohortmap.llm.words import NON_ALPHANUMERIC, TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉ9_\x00 \t\n\x0b\x1c\xa0.", max_size=60), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_reference_regex(texts):
    for tokenized, pattern, normalize in [
        (TokenizedTexts(pa.array(texts, pa.string())), rb"[^\x20\x09-\x0D]+", bytes),
        (
            TokenizedTexts(pa.array(texts, pa.string()), NON_ALPHANUMERIC, True),
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            bytes.lower,
        ),
    ]:
        expected = [
            re.findall(pattern, normalize((text or "").encode())) for text in texts
        ]
        assert tokenized.counts.tolist() == list(map(len, expected))
        assert tokenized.strings().to_pylist() == [
            word.decode() for matches in expected for word in matches
        ]


def test_word_hashes_match_only_for_equal_words():
    words = [
        "a",
        "a\x00",
        "\x00a",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "x" * 8 + "y" * 8 + "z" * 8,
    ]
    words += ["x" * 8 + "z" * 8 + "y" * 8, "q" * 100_000, "q" * 100_001]
    first_hashes, second_hashes = np.split(
        TokenizedTexts(pa.array([" ".join(words), "\n\t".join(words)])).hashes(), 2
    )
    assert first_hashes.tolist() == second_hashes.tolist() and len(
        set(first_hashes)
    ) == len(words)


def test_batch_slices_cover_all_rows_and_split_after_oversized_row():
    assert pieces(np.array([4, 4, 4, 100, 1, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert pieces(np.array([], int), 10) == []
