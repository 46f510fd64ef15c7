"""Salted joins for skewed keys and Bloom filter joins for low match rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import materialize

_MAX_HOT_KEYS = 1000

# This sizing gives the Bloom filter a false positive rate of about 1% and caps it at 32 MB.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 48
_MOST_BLOCKS = 1 << 19


class SaltedJoin:
    """Join a materialized DataFrame, salting hot keys to spread their rows across all tasks.

    AQE detects skew by size in bytes, so it misses heavily repeated rows that compress well. Instead, one scan of the
    key columns with a frequent-items sketch finds keys with over a quarter of a task's rows. Those rows are salted by
    their position in the input, and matching rows on the other side are replicated for every salt value.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hashes_df = rows.select(F.xxhash64(*key).alias("key"))
        row_count, top_keys = hashes_df.selectExpr(
            "count(*)", f"approx_top_k(key, {min(num_salts, _MAX_HOT_KEYS)})"
        ).first()
        hot_hashes = [
            key_hash
            for key_hash, count in top_keys
            if count > max(row_count / num_salts, num_salts)
        ]
        self.is_hot = F.xxhash64(*key).isin(hot_hashes)
        self._salts = F.when(self.is_hot, num_salts).otherwise(1)
        self._key = list(key)
        self._salt = "_".join(["_salt", *key])
        self.salted = rows.withColumn(
            self._salt, F.pmod(F.xxhash64(F.monotonically_increasing_id()), self._salts)
        )

    def join(
        self, other: DataFrame, how: str = "inner", salted: DataFrame | None = None
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join. The join key types must match on both sides.

        To chain joins, pass a DataFrame derived from ``self.salted`` as ``salted``.
        """
        replicated_df = other.withColumn(
            self._salt, F.explode(F.sequence(F.lit(0).cast("long"), self._salts - 1))
        )
        return (
            (self.salted if salted is None else salted)
            .join(replicated_df, [*self._key, self._salt], how)
            .drop(self._salt)
        )


class BloomFilterJoin:
    """Join a large materialized DataFrame to one with few of its keys, shuffling only rows that may match.

    A Bloom filter on the keys in ``keys_df`` selects the ``candidates``. A salted join then finds the exact matches.
    """

    def __init__(self, rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> None:
        self.candidates, self._rest = split_by_keys(rows, keys_df, key)
        self._salted = SaltedJoin(self.candidates, key)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        Every join key in ``other`` must be present in the ``keys_df`` used to build the filter.
        """
        keep_unmatched = {
            "inner": False,
            "left_semi": False,
            "left": True,
            "left_anti": True,
        }[how]
        joined_df = self._salted.join(other, how)
        return (
            joined_df.unionByName(self._rest, allowMissingColumns=True)
            if keep_unmatched
            else joined_df
        )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys_df``, without shuffling either part.

    Uses a Bloom filter with a capped size, so the false positive rate rises beyond 25 million keys.
    Both inputs are read more than once, so they should be materialized.
    """
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in key)
    )
    block_expr = f"pmod(xxhash64(_hash), {num_blocks}) AS _block"
    bit_masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }

    word_exprs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    )
    # Shuffle before aggregating, because a hash is smaller than a partially aggregated block.
    hashes_df = (
        keys_df.select(key_hash.alias("_hash"))
        .selectExpr("*", block_expr)
        .repartition("_block")
    )
    bloom_df = materialize(hashes_df.groupBy("_block").agg(*word_exprs))

    probed_df = (
        rows.withColumn("_hash", key_hash)
        .selectExpr("*", block_expr)
        .join(F.broadcast(bloom_df), "_block", "left")
    )
    might_match = F.expr(
        " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0" for word, mask in bit_masks.items()
        )
    )
    temp_columns = ("_hash", "_block", *bit_masks)
    return probed_df.filter(might_match).drop(*temp_columns), probed_df.filter(
        ~might_match
    ).drop(*temp_columns)
