"""A keyed Feistel permutation of mixed-radix numbers, as a column expression (after Black and Rogaway, 2002).

A number is an array of fields, each with a ``value`` below its ``radix``. Rounds alternate between the even and the odd
fields, shifting them modulo their radix by a keyed hash of the others. Each round is invertible, so the network is a
bijection on exactly the numbers with those radices, and no cycle walking is needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
)

ROUNDS = 12


def make_field(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def permute(fields: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Permute ``fields``, or apply the inverse. Each ``tweak`` and radix sequence gives an independent permutation."""

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_values = F.filter(state, lambda _, index: index % 2 != round_index % 2)[
            "value"
        ]
        hash_inputs = [
            lit(key),
            tweak,
            round_index,
            state["radix"].cast("string"),
            fixed_values.cast("string"),
        ]

        def shift_field(field: Column, index: Column) -> Column:
            offset = conv(
                substring(sha2(concat_ws("|", *hash_inputs, index), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = pmod(
                field["value"] + (-offset if inverse else offset), field["radix"]
            )
            return when(
                index % 2 == round_index % 2, make_field(shifted, field["radix"])
            ).otherwise(field)

        return transform(state, shift_field)

    return aggregate(lit(sorted(range(ROUNDS), reverse=inverse)), fields, apply_round)
