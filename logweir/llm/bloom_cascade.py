"""Bloom filter cascade: exact set membership as a column expression, for keys from a known universe.

The first Bloom filter contains the member keys. The second contains the non-members that are false positives of the
first, the third the members that are false positives of the second, and so on until a level has no false positives.
The first level that rejects a key determines the result: non-member for an odd level, member for an even one.

The cascade uses about `1.44 * log2(universe / members) + 5` bits per member, regardless of key length.
That is small enough to embed in the query plan, so a lookup needs no join or shuffle.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.sources.scratch import workspace

# Even with 10^13 non-members, a cascade with this many members stays under 10 MB.
MAX_LISTED_KEYS = 2_000_000

# A false positive rate of 1/2 would use the fewest bits, but each extra level costs a Spark job.
_SUBSEQUENT_LEVEL_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomLevel:
    seed: int
    n_hashes: int
    words: tuple[int, ...]

    def lets_through(self, key: Column) -> Column:
        words = integer_array_literal(self.words, "long")

        def is_bit_set(hash_index: Column) -> Column:
            word_index, bit_offset = _bit_position(
                key, self.seed, hash_index, len(self.words)
            )
            return F.getbit(F.get(words, word_index), bit_offset) == 1

        return F.forall(_hash_indices(self.n_hashes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and keys in the universe; other keys may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.lets_through(key) & ~is_member
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a string column `key`. Duplicate and null keys are ignored."""
    key = F.col("key")
    universe = universe.select(key).dropna()
    with workspace(members.sparkSession) as checkpoint:
        members = checkpoint(members.select(key).dropna().distinct())
        n_members = members.count()
        if n_members > MAX_LISTED_KEYS:
            raise ValueError(
                f"{n_members} keys are too many for one cascade; split the list"
            )
        if not n_members:
            return BloomCascade(())

        # This error rate yields fewer false positives than members. The approximate count only affects filter size.
        n_universe = universe.agg(F.approx_count_distinct(key)).first()[0]
        levels = [
            _build_level(
                members,
                n_members,
                0,
                min(0.5, n_members / (math.sqrt(2) * max(n_universe, 1))),
            )
        ]
        candidates = universe.filter(levels[0].lets_through(key)).withColumn(
            "listed", F.lit(False)
        )
        labeled_keys = candidates.union(members.withColumn("listed", F.lit(True)))
        unresolved = checkpoint(
            labeled_keys.groupBy(key).agg(F.max("listed").alias("listed"))
        )
        while True:
            false_positives = unresolved.filter(
                F.col("listed") == (len(levels) % 2 == 0)
            )
            n_false_positives = false_positives.count()
            if not n_false_positives:
                return BloomCascade(tuple(levels))
            levels.append(
                _build_level(
                    false_positives,
                    n_false_positives,
                    len(levels),
                    _SUBSEQUENT_LEVEL_ERROR_RATE,
                )
            )
            unresolved = checkpoint(unresolved.filter(levels[-1].lets_through(key)))


def integer_array_literal(values: Iterable[int], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single string and constant-folded by the optimizer."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _build_level(
    keys: DataFrame, n_keys: int, seed: int, error_rate: float
) -> BloomLevel:
    n_hashes = math.ceil(-math.log2(error_rate))
    words = [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
    word_index, bit_offset = _bit_position(
        F.col("key"), seed, F.col("draw"), len(words)
    )
    nonzero_words = (
        keys.select("key", F.explode(_hash_indices(n_hashes)).alias("draw"))
        .groupBy(word_index)
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)))
    )
    for index, bits in nonzero_words.collect():
        words[index] = bits
    return BloomLevel(seed, n_hashes, tuple(words))


def _hash_indices(n_hashes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(n_hashes))


def _bit_position(
    key: Column, seed: int, hash_index: Column, n_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit offset of `key` for one hash function."""
    position = F.pmod(F.xxhash64(F.lit(seed), hash_index, key), F.lit(64 * n_words))
    return F.shiftright(position, 6).cast("int"), position.bitwiseAND(63).cast("int")
