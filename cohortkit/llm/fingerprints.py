"""Weighted SimHash fingerprinting and near-duplicate search for documents.

The search uses permuted block tables (Manku, Jain and Das Sarma, 2007). This module uses only
built-in Spark functions.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import simhash
from cohortkit.llm.corpus import select_texts, working_tables
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store, materialize

TERM_WORDS = 2
HAMMING_RADIUS = 3
KEY_BLOCKS = 3
# Maximum fingerprints per key for direct pairwise comparison; larger cells are split.
HOT_CELL_ROWS = 4096

_MAX_TERM_WEIGHT = 16


def fingerprint_documents(docs: DataFrame, shingle_size: int = TERM_WORDS) -> DataFrame:
    """Return `doc_id` and a 64-bit SimHash `fingerprint` for each document.

    Text that is null or has no words hashes to zero, and tied bits resolve to 0. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    return fingerprint_texts(select_texts(docs), ["doc_id"], shingle_size)


def fingerprint_texts(
    df: DataFrame, keys: Sequence[str], shingle_size: int = TERM_WORDS
) -> DataFrame:
    """Compute the SimHash `fingerprint` of `text`, grouped by `keys`.

    Terms are lowercase shingles of `shingle_size` words. Each occurrence is weighted by its byte
    length, up to a cap, to downweight short stop words. The weights need no corpus statistics, so
    fingerprints are comparable across runs.
    """
    terms = simhash.explode_shingles(df, keys, F.lower("text"), shingle_size)
    return simhash.compute_simhash(
        terms, keys, F.least(F.octet_length("term"), F.lit(_MAX_TERM_WEIGHT))
    )


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - simhash.distance(a, b) / simhash.BITS


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    store: Store = materialize,
    tile_rows: int = simhash.TILE_ROWS,
    crowd_rows: int = HOT_CELL_ROWS,
) -> DataFrame:
    """Find all distinct `fingerprint` pairs `a` < `b` within Hamming distance `radius`.

    The bits are split into `radius + key_blocks` blocks, so near-duplicates match on at least
    `key_blocks` of them. Each combination of that many blocks gets a table, keyed by those bits
    as if they were permuted to the front. More key blocks give more tables with longer keys: the
    default of 20 tables with keys of about 32 bits suits a few billion fingerprints.

    Hot cells, where more than `crowd_rows` fingerprints share a key (e.g. templated pages), are
    split recursively on their remaining bits. This bounds the comparisons per fingerprint without
    missing any pairs. Null values are ignored.
    """
    masks = F.array(*map(simhash.as_long, _table_masks(radius, key_blocks)))
    entries = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .select("fingerprint", F.posexplode(masks).alias("table", "mask"))
        .selectExpr("fingerprint", "table", "mask", "fingerprint & mask AS key")
    )

    def is_first_match(a: Column, b: Column) -> Column:
        key_matches = F.transform(
            masks, lambda mask: a.bitwiseXOR(b).bitwiseAND(mask) == 0
        )
        return F.array_position(key_matches, True) == F.col("table") + 1

    is_splittable = simhash.BITS - F.bit_count("mask") >= radius + key_blocks
    is_hot = (F.col("count") > crowd_rows) & is_splittable

    def search(entries_df: DataFrame) -> DataFrame:
        cells = store(simhash.find_shared_cells(entries_df))
        leaf_cells = cells.filter(~is_hot)
        hot_cells = cells.filter(is_hot)
        pairs = simhash.close_pairs(
            entries_df, leaf_cells, radius, store, tile_rows, is_first_match
        )
        if hot_cells.isEmpty():
            return pairs
        rekeyed_df = store(_with_longer_keys(entries_df, hot_cells, radius, key_blocks))
        return pairs.union(search(rekeyed_df)).distinct()

    return search(entries).withColumn(
        "distance", simhash.distance(F.col("a"), F.col("b"))
    )


def count_near_duplicates(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Add `n_near` to a materialized table: the count of other rows within `radius` bits."""
    with working_tables(fingerprints.sparkSession) as store:
        exact_counts = store(
            fingerprints.groupBy("fingerprint").agg(F.count("*").alias("rows"))
        )
        pairs = store(find_near_pairs(exact_counts, radius, store=store))
        edges = pairs.selectExpr("stack(2, a, b, b, a) AS (own, fingerprint)")
        neighbours = lookup_join(edges, exact_counts, ["fingerprint"], "inner").select(
            "own", "rows"
        )
        grouped = exact_counts.union(neighbours).groupBy("fingerprint")
        near_counts = materialize(grouped.agg((F.sum("rows") - 1).alias("n_near")))
    return lookup_join(fingerprints.drop("n_near"), near_counts, ["fingerprint"])


def _with_longer_keys(
    entries: DataFrame, cells: DataFrame, radius: int, key_blocks: int
) -> DataFrame:
    """Extend the key of each entry in `cells`, once per combination of blocks of unused bits."""
    num_blocks = radius + key_blocks
    free_bits = F.expr(
        f"filter(sequence(0, {simhash.BITS - 1}), bit -> getbit(mask, bit) = 0)"
    )

    def extend_mask(block_ids: Column) -> Column:
        bits = F.filter(
            free_bits, lambda _, i: F.array_contains(block_ids, i % num_blocks)
        )
        bit_masks = F.transform(
            bits, lambda bit: F.call_function("shiftleft", simhash.as_long(1), bit)
        )
        return F.aggregate(
            bit_masks, "mask", lambda acc, bit_mask: acc.bitwiseOR(bit_mask)
        )

    block_sets = F.lit(
        [list(block_ids) for block_ids in combinations(range(num_blocks), key_blocks)]
    )
    join_keys = ["table", "mask", "key"]
    masks = cells.select(
        *join_keys, F.transform(block_sets, extend_mask).alias("masks")
    )
    return (
        lookup_join(entries, masks, join_keys, "inner")
        .select("fingerprint", "table", F.explode("masks").alias("mask"))
        .distinct()
        .withColumn("key", F.expr("fingerprint & mask"))
    )


def _table_masks(radius: int, key_blocks: int) -> list[int]:
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > simhash.BITS:
        raise ValueError(f"Cannot search radius {radius} with {key_blocks} key blocks")
    bounds = [simhash.BITS * i // num_blocks for i in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return [sum(masks) for masks in combinations(block_masks, key_blocks)]
