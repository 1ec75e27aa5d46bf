"""A keyed permutation of mixed-radix numbers: a Feistel network of built-in functions."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import let

ROUNDS = 10


class FeistelCipher(NamedTuple):
    """Each key and tweak has its own permutation. With ``reverse`` it runs backwards."""

    key: str
    tweak: str
    reverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of digits to another in which each is again below its radix.

        The halves are the even and the odd places. A round adds to one half, place by place, numbers
        drawn from a SHA-256 of the key and the other half. Any set of radices is permuted exactly, so
        no result has to be rejected and tried again.
        """
        secret = hashlib.sha256(f"{self.tweak}:{self.key}".encode()).hexdigest()
        sign = -1 if self.reverse else 1

        def run(bases: Column) -> Column:
            def one_round(state: Column, number: Column) -> Column:
                resting = F.filter(state, lambda _, place: (place + number) % 2 == 1)
                fields = [
                    lit(secret),
                    *(value.cast("string") for value in (number, bases, resting)),
                ]

                def shifted(seed: Column) -> Column:
                    def shift(digit: Column, place: Column) -> Column:
                        moved = pmod(
                            digit + sign * pmod(xxhash64(seed, place), bases[place]),
                            bases[place],
                        )
                        return when((place + number) % 2 == 0, moved).otherwise(digit)

                    return transform(state, shift)

                return let(sha2(concat_ws(":", *fields), 256), shifted)

            return aggregate(
                lit(list(range(ROUNDS))[::sign]), digits.cast("array<long>"), one_round
            )

        return let(radices, run)
