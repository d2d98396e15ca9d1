import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterspark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rosterspark.llm.tokenizing import (
    WordTokenizer,
    supports_word_caching,
    read_tokenizer_json,
    cache_word_ids,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, library, reference_token_ids

TRICKY_STRINGS = [*" \n\t\r\xa0\x85 　aZs'1.,!<|>éΣ̸́中", "ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(TRICKY_STRINGS) | st.characters(codec="utf-8")).map(
    "".join
)


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), end_id=7)
    return [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = WordTokenizer(read_tokenizer_json(resolve_tokenizer_path(name)))

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(TEXTS | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1, max_size=5)
    )
    def assert_matches_reference(texts):
        assert encode_texts(tokenizer, texts) == [
            [*reference_token_ids(name, text), 7] for text in texts
        ]

    assert_matches_reference()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two\nthree"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encode_texts(WordTokenizer(json.dumps(config)), [text, ""]) == [
        [*expected, 7],
        [7],
    ]


def test_word_caching_support_depends_on_tokenizer_config():
    assert all(
        supports_word_caching(library(name))
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    )
    config = json.loads(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "New York"},
        "content": "NYC",
    }
    assert encode_texts(WordTokenizer(json.dumps(config)), ["New York"]) == [
        [*reference_token_ids(BYTE_TOKENIZER, "NYC"), 7]
    ]


def test_word_cache_is_bounded():
    cache = {}
    for word in ["x" * 100, *map(str, range(100))]:
        cache_word_ids(cache, word, b"", limit=16)
    assert len(cache) <= 16 and "0" in cache and "x" * 100 not in cache
