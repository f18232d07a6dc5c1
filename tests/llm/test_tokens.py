import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradfree.llm.jobs import production_packing_config
from gradfree.llm.tokens import Encoder, tokenizer_file
from tests.support import read_rows

FRAGMENTS = [
    *"aBİſßŉéΣ語😀́.,!'1 \n\x0b\x1c\x85\xa0\0",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(production_packing_config().tokenizer)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(production_packing_config().tokenizer))


def assert_encoder_matches_tokenizer(encoder, tokenizer, texts):
    token_ids, token_counts = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert token_counts.tolist() == [len(sequence) for sequence in expected]
    assert token_ids.tolist() == [
        token_id for sequence in expected for token_id in sequence
    ]


@settings(derandomize=True, database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encoder.by_word
    assert_encoder_matches_tokenizer(encoder, tokenizer, texts)


def test_encoding_is_identical_with_cold_and_warm_cache(
    encoder, tokenizer, small_tables
):
    texts = [row["text"] for row in read_rows(small_tables, "documents")]
    for _ in range(2):
        assert_encoder_matches_tokenizer(encoder, tokenizer, texts)


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoder = Encoder(tokenizer)
    assert not encoder.by_word
    assert_encoder_matches_tokenizer(
        encoder, tokenizer, ["Two  spaces,\nand a line.", ""]
    )
