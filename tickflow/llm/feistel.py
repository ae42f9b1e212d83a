"""A keyed permutation of mixed-radix numbers, as a SQL expression.

This is an alternating Feistel network with digit-wise addition (Bellare, Ristenpart, Rogaway and
Stegers, "Format-preserving encryption", 2009). Its halves are the digits at even and odd positions.
Each round shifts one half by offsets derived from the key and the other half, which is unchanged.
Every round is therefore invertible, and no two inputs map to the same output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.evaluation import let

PASSES = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, reverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of longs, keeping each digit below its radix.

    Args:
        digits: The mixed-radix number to permute.
        radices: The radix of each position. A position with radix 1 stays 0.
        key: The secret key that selects the permutation.
        tweak: A public string. Each tweak gives an independent permutation for the same key.
        reverse: Whether to apply the inverse permutation.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    first, last, sign = (PASSES - 1, 0, -1) if reverse else (0, PASSES - 1, 1)

    def apply_round(state: Column, round_idx: Column) -> Column:
        def is_active(position: Column) -> Column:
            return position % 2 == round_idx % 2

        def shift_active_half(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                offset_hex = F.substring(
                    F.sha2(F.concat_ws(":", seed, position), 256), 1, 15
                )
                shifted = F.pmod(
                    digit + sign * F.conv(offset_hex, 16, 10).cast("long"),
                    radices[position],
                )
                return F.when(is_active(position), shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, position: ~is_active(position)).cast(
            "array<string>"
        )
        hash_input = F.concat_ws(
            ":", key_digest, tweak, F.size(state), round_idx, fixed_half
        )
        return let(F.sha2(hash_input, 256), shift_active_half)

    return F.aggregate(
        F.sequence(F.lit(first), F.lit(last)), digits.cast("array<long>"), apply_round
    )
