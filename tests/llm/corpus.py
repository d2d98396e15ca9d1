"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from rosterspark.llm.tokenizing import resolve_tokenizer_path
from tests.support import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "ids start length score label draw counts kept rule digest row identity name node position origin part number"
    " arc run shard slot payload seconds original vector block rank pseudonyms"
    " form draws key path signs buckets core copies links"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "It's 12 o'clock; we'll  see.\r\n\r\n  Indented ",
    "a\xa0 b  c\x85 d\x1c e　 \n",
    "Zoë é ΟΔΟΣ İstanbul 中文 👩‍👩‍👧 \x00 ﻿�",
    "before<|endoftext|>after <|endoftext|> <|startoftext|> <|endof",
    "x" * 5000,
]


def prose(chance, words):
    """Generate random pseudo-words with occasional punctuation and line breaks."""
    syllables = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiou"]
    random_words = (
        "".join(chance.choices(syllables, k=chance.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        word + chance.choices([" ", ", ", ".\n"], [20, 1, 1])[0]
        for word in random_words
    ).rstrip()


def edge_case_documents():
    """Return ``(doc_id, text)`` records including nulls, a very long text, a duplicate row and an ID with two texts."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, rng.randint(1, 600)) for _ in range(40)),
    ]
    records = [(7 * i - 20, text) for i, text in enumerate(texts)]
    records += [
        records[-1],
        (records[-2][0], "another text"),
        (None, "no ID"),
        (2**62, "a large ID"),
    ]
    rng.shuffle(records)
    return records


def documents(spark, records, num_partitions=3):
    """Create a DataFrame with ``doc_id``, ``text`` and all of ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", records).repartition(num_partitions)
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b c"])
    )


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_no_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
