"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses a Feistel network with digit-wise addition, similar to FFX (Bellare, Rogaway and Spies, 2010). The two halves
are the digits at even and odd positions. Each round hashes one half with the key and adds the result to the other,
modulo each digit's radix. The output always stays within the domain, so no cycle walking is needed.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterspark.llm.expressions import let

ROUNDS = 10


def mixed_radix(
    is_valid: Column, digits: Column, radices: Column, tweak: Column
) -> Column:
    """Pack the arguments of :func:`permute` into a struct where ``is_valid`` is true, otherwise return null."""
    return when(
        is_valid,
        struct(digits.alias("digits"), radices.alias("radices"), tweak.alias("tweak")),
    )


def permute(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Apply the permutation determined by ``key``, ``tweak`` and ``radices`` to an array of integer ``digits``."""
    derived_key = lit(hashlib.sha256(f"feistel:{key}".encode()).hexdigest())
    rounds = list(reversed(range(ROUNDS)) if inverse else range(ROUNDS))

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(pos: Column) -> Column:
            return pos % 2 == round_index % 2

        def shift_digit(digest: Column, digit: Column, pos: Column) -> Column:
            shift = pmod(xxhash64(digest, pos), radices[pos]).cast("int")
            shifted = pmod(digit - shift if inverse else digit + shift, radices[pos])
            return when(is_active(pos), shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, pos: ~is_active(pos))
        message = concat_ws(
            "|",
            derived_key,
            round_index,
            radices.cast("string"),
            fixed_half.cast("string"),
            tweak,
        )
        return let(
            sha2(message, 256),
            lambda digest: transform(
                state, lambda digit, pos: shift_digit(digest, digit, pos)
            ),
        )

    return aggregate(lit(rounds), digits.cast("array<int>"), apply_round)
