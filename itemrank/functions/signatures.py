"""Single-hash Bloom filters. Each value sets one bit, so a value whose bit is unset is not in the set."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bloom_signature(value: Column, num_words: int) -> Column:
    """Aggregate a group's values into a Bloom filter, stored as an array of ``num_words`` 64-bit words."""
    word_index, mask = _word_index_and_mask(value, num_words)
    return F.array(
        *(
            F.bit_or(F.when(word_index == i, mask).otherwise(0))
            for i in range(num_words)
        )
    )


def might_contain(signature: Column, value: Column, num_words: int) -> Column:
    """Test membership, with no false negatives. ``value`` must have the same type as the inserted values."""
    word_index, mask = _word_index_and_mask(value, num_words)
    return F.get(signature, word_index).bitwiseAND(mask) != 0


def _word_index_and_mask(value: Column, num_words: int) -> tuple[Column, Column]:
    bit_index = F.pmod(F.xxhash64(value), F.lit(64 * num_words)).cast("int")
    return F.shiftright(bit_index, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index % 64
    )
