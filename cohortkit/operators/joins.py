"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortkit.functions.sql import quoted

BROADCAST_THRESHOLD_BYTES = 16 << 20

_HOT_KEY_FRACTION = 0.001
_SALT_BUCKETS = 256


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left or inner join `facts`, whose keys may be skewed, to a lookup table with one row per key.

    The lookup table is measured first and broadcast if it is small enough. Otherwise both sides are
    shuffled, with hot keys salted to spread their rows across tasks.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return facts.join(F.broadcast(lookup), list(keys), how)

    key_hash = F.xxhash64(*keys)
    # One task merges the frequent keys of all partitions, so use only a few partitions per core.
    num_partitions = 4 * facts.sparkSession.sparkContext.defaultParallelism
    key_hashes = facts.select(key_hash.alias("digest")).coalesce(num_partitions)
    is_hot = key_hash.isin(
        key_hashes.stat.freqItems(["digest"], _HOT_KEY_FRACTION).first()[0]
    )
    # Duplicate rows have the same hash, so include the source partition id to spread them out.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *map(quoted, facts.columns)),
        F.lit(_SALT_BUCKETS),
    )
    salted = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    max_salt = F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0)
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a lookup table built by `create_local_df`, and so small enough to broadcast.

    The join is null-safe. With plain equality Spark would add a null filter on each join key,
    evaluating a derived key such as the nearest segment twice.
    """
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(F.broadcast(lookup.withColumnsRenamed(aliases)), F.expr(condition))
    return joined.drop(*aliases.values())


def fits_broadcast(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether the estimated size of `df` is at most `broadcast_bytes`. Triggers a scan."""
    size_exprs = [f"{8 * len(df.columns)}L"] + [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    size_bytes = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return size_bytes <= broadcast_bytes
