import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from fenceline.llm.jobs import load_lossless_vocabulary, load_packing_vocabulary
from fenceline.llm.tasks import slice_by_bytes
from fenceline.llm.text import Texts
from fenceline.llm.tokens import Vocabulary
from tests.llm.corpus import read_rows

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\x00.,'!-$sAaz1×÷éÉßİΣ中😀\u0301",
    "'ll",
    "<|endoftext|>",
    " the",
    "w" * 9,
]
edge_case_texts = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
)


@settings(max_examples=200)
@given(edge_case_texts)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    actual = Texts.of(pa.array(["sliced off", *texts])[1:]).words()
    assert actual.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(max_examples=200)
@given(edge_case_texts)
def test_replaces_non_letters_with_spaces(texts):
    actual = (
        Texts.of(pa.array(texts, pa.string()))
        .letters(digits=False)
        .data.tobytes()
        .decode()
    )
    joined = "".join(f"{text or ''} " for text in texts)
    assert actual == "".join(
        char if char.isalpha() else " " * len(char.encode()) for char in joined
    )


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    texts = pa.array(["a", None, "b" * 5_000, "", "c" * 900, "d"])
    assert [texts[chunk].to_pylist() for chunk in slice_by_bytes(texts, 1_000)][:2] == [
        ["a", None],
        ["b" * 5_000],
    ]
    assert (
        sum((texts[chunk].to_pylist() for chunk in slice_by_bytes(texts, 1_000)), [])
        == texts.to_pylist()
    )
    assert slice_by_bytes(texts[:0]) == []


@pytest.fixture(
    scope="module", params=[load_packing_vocabulary, load_lossless_vocabulary]
)
def vocabulary(request) -> Vocabulary:
    return request.param()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return vocabulary.tokenizer()


def assert_encoding_matches_tokenizer(
    vocabulary: Vocabulary, tokenizer, texts: list
) -> None:
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@settings(max_examples=400)
@given(texts=edge_case_texts)
def test_cached_chunk_encoding_matches_full_text_encoding(vocabulary, tokenizer, texts):
    assert vocabulary._encoder.can_cut
    assert_encoding_matches_tokenizer(vocabulary, tokenizer, texts)


def test_sample_documents_encode_identically_with_warm_cache(
    vocabulary, tokenizer, tiny_sources
):
    texts = [row["text"] for row in read_rows(tiny_sources, "documents")]
    for _ in range(2):
        assert_encoding_matches_tokenizer(vocabulary, tokenizer, texts)


def test_falls_back_to_full_text_encoding_when_chunking_is_unsupported():
    tokenizer = load_lossless_vocabulary().tokenizer()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    vocabulary = Vocabulary(tokenizer.to_str(), end_id=70_000)
    assert_encoding_matches_tokenizer(vocabulary, tokenizer, ["One, two.\nThree", None])
    assert not vocabulary._encoder.can_cut
