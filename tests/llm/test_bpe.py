import itertools
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterspark.llm.bpe import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    decode_documents,
    encode_documents,
    word_patterns,
)
from rosterspark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rosterspark.llm.tokenizing import (
    packed,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    documents,
    library,
    reference_token_ids,
    edge_case_documents,
    unpack_ids,
)
from tests.llm.test_tokenizing import TRICKY_STRINGS
from tests.support import assert_same_rows, make_df, rows

CHARACTER_RUNS = st.tuples(
    st.sampled_from(TRICKY_STRINGS) | st.characters(codec="utf-8"),
    st.sampled_from([1, 1, 1, 2, 20, 200]),
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return StreamEncoder(vocabulary, word_patterns())


def make_vocabulary(merges):
    config = json.loads(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    tokens = dict.fromkeys([*base_tokens, *map("".join, merges)])
    config["model"] |= {
        "vocab": {token: i for i, token in enumerate(tokens)},
        "merges": merges,
    }
    return Vocabulary(json.dumps(config))


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(st.lists(CHARACTER_RUNS, max_size=25), st.sampled_from([1, 2, 3, 7, 50]))
def test_encoding_matches_reference_for_any_chunk_size(encoder, runs, chunk_size):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    ids = (
        b"".join(
            encoder.feed(text[i : i + chunk_size])
            for i in range(0, len(text), chunk_size)
        )
        + encoder.finish()
    )
    assert unpack_ids(ids) == reference_token_ids(BYTE_TOKENIZER, text)


def test_encoding_matches_reference_for_newer_unicode_letters(encoder):
    text = "".join(
        f"a{chr(code_point)}'s "
        for code_point in [*range(0x500, 0xD00), *range(0x10900, 0x11E00)]
    )
    assert unpack_ids(encoder.finish(text)) == reference_token_ids(BYTE_TOKENIZER, text)


@pytest.mark.parametrize("alphabet", ["etaoinshr", "0123456789", " ", "-=", "中文"])
def test_encoding_very_long_word_uses_constant_memory(vocabulary, encoder, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000))
    ids = b""
    for i in range(0, len(text), 100):
        ids += encoder.feed(text[i : i + 100])
        assert encoder.held < 2 * vocabulary.lookahead
    assert unpack_ids(ids + encoder.finish()) == reference_token_ids(
        BYTE_TOKENIZER, text
    )


def test_lookahead_covers_merge_chain_where_last_byte_changes_first_token():
    chained_vocab = make_vocabulary(
        [list(pair) for pair in itertools.pairwise("abcdefg")][::-1]
    )
    assert chained_vocab.merge(b"abcdef")[0] != chained_vocab.merge(b"abcdefg")[0]
    assert chained_vocab.lookahead == 6
    assert (
        make_vocabulary(
            [list(pair) for pair in itertools.pairwise("abcdefg")]
        ).lookahead
        == 1
    )


def test_rejects_non_streamable_tokenizers():
    with pytest.raises(ValueError, match="out of order"):
        make_vocabulary([["ab", "a"], ["a", "b"]])
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(read_tokenizer_json(resolve_tokenizer_path(WORD_TOKENIZER)))


def test_incremental_decoding_matches_reference_including_invalid_utf8(vocabulary):
    rng = random.Random(1)
    decoder = StreamDecoder(vocabulary)
    for _ in range(500):
        ids = [
            rng.randrange(rng.choice([256, 256, 51_000]))
            for _ in range(rng.randrange(20))
        ] + [50_256]
        rng.shuffle(ids)
        text = (
            "".join(decoder.feed(packed([token])) for token in ids) + decoder.finish()
        )
        assert text == library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)


def test_edge_case_documents_round_trip(spark):
    records = edge_case_documents()
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded = decode_documents(
        encode_documents(documents(spark, records), path, 333), path, 5
    )
    assert_same_rows(
        decoded,
        [
            (doc_id, packed(reference_token_ids(BYTE_TOKENIZER, text)), text or "")
            for doc_id, text in records
        ],
    )
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).collect()
        == []
    )
    assert rows(
        decode_documents(make_df(spark, "doc_id int, ids binary", [(1, None)]), path)
    ) == [(1, b"", "")]
