"""Bloom filtering to separate rows unaffected by a join or deduplication before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, lit, pmod

from cartlake.functions.values import quoted
from cartlake.operators.shaping import select_columns
from cartlake.sources.storage import materialize, materialize_with_count

MAX_WORDS = 2_000_000
_KEYS_PER_WORD = 3
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (40, 46, 52, 58)
)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so equal int and bigint values get the same hash."""
    casts_sql = ", ".join(f"string({quoted(key)})" for key in keys)
    return expr(f"xxhash64({casts_sql})").alias("_hash")


class Sieve:
    """A Bloom filter on string, integer or datetime ``keys``, applied as a broadcast join.

    It has a few false positives but no false negatives, and rows with the same key always get the
    same result. It uses about three bytes per key, up to ``MAX_WORDS`` rows. Beyond that, only the
    false positive rate grows.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str], key_count: int):
        self._keys = keys
        self._word_no = pmod(
            "_hash", lit(min(key_count // _KEYS_PER_WORD + 1, MAX_WORDS))
        )
        hashes_by_word = hashes.groupBy(self._word_no.alias("_word_no"))
        self._words = materialize(hashes_by_word.agg(expr(f"bit_or({_MASK}) AS _word")))

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a Bloom filter from all keys in ``df``."""
        hashes = df.select(_key_hash(keys))
        return cls(hashes, keys, hashes.agg(approx_count_distinct("_hash")).first()[0])

    @classmethod
    def of_repeats(
        cls, df: DataFrame, keys: Sequence[str], existing_df: DataFrame | None = None
    ) -> "Sieve":
        """Build a Bloom filter from the keys duplicated in ``df`` or shared with ``existing_df``."""
        weighted = df.select(_key_hash(keys), lit(2).alias("weight"))
        if existing_df is not None:
            weighted = weighted.union(existing_df.select(_key_hash(keys), lit(1)))
        duplicates = (
            weighted.groupBy("_hash")
            .agg(F.sum("weight").alias("weight"))
            .filter("weight > 2")
        )
        hashes, key_count = materialize_with_count(duplicates.select("_hash"))
        return cls(hashes, keys, key_count)

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the filter may contain the row's key."""
        hashed = df.select("*", _key_hash(self._keys)).withColumn(
            "_word_no", self._word_no
        )
        joined = hashed.join(broadcast(self._words), "_word_no", "left")
        might_contain = expr(f"(({_MASK}) & ~coalesce(_word, 0L)) = 0")
        return select_columns(
            joined.withColumn(name, might_contain), [*df.columns, name]
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter."""
        return self.marked(df, "_caught").filter("_caught").drop("_caught")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self.marked(df, "_caught").filter("NOT _caught").drop("_caught")
