"""SimHash fingerprints and the exact comparison of those that share a cell, in SQL functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.expressions import split_words
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store

BITS = 64
TILE_ROWS = 512

_LANE_BITS = BITS // 2


def explode_shingles(
    rows: DataFrame, keys: Sequence[str], text: Column, size: int
) -> DataFrame:
    """`keys` and a `term` for each run of `size` words in `text`, joined by spaces.

    A shorter text is one term. A text without words has a single empty term.
    """
    word_list = F.col("_words")
    count = F.greatest(F.size(word_list) - size + 1, F.lit(1))
    parts = [f"_word_{i}" for i in range(size)]
    shifted = (
        F.slice(word_list, i + 1, count).alias(part) for i, part in enumerate(parts)
    )
    return (
        rows.select(*keys, split_words(text).alias("_words"))
        .select(*keys, F.inline_outer(F.arrays_zip(*shifted)).alias(*parts))
        .select(*keys, F.concat_ws(" ", *parts).alias("term"))
    )


def compute_simhash(terms: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """The `fingerprint` of each key's terms (Charikar, 2002).

    A term votes with its whole, non-negative `weight` for the bits set in its XXH64 hash and
    against the others. A bit is 1 if its votes sum to more than zero. Each sum counts two bits, one
    in each half of a long, and the votes are summed before any shuffle.
    """
    both_lanes = (1 << _LANE_BITS) + 1
    low_lane = (1 << _LANE_BITS) - 1
    ballots = terms.select(
        *keys, F.xxhash64("term").alias("_hash"), weight.alias("_weight")
    )
    counts = ballots.groupBy(*keys).agg(
        F.sum("_weight").alias("_total"),
        *(
            F.expr(
                f"sum((shiftright(_hash, {bit}) & {both_lanes}L) * _weight) AS _for_{bit}"
            )
            for bit in range(_LANE_BITS)
        ),
    )
    in_favour = [f"(_for_{bit} & {low_lane}L)" for bit in range(_LANE_BITS)]
    in_favour += [f"shiftright(_for_{bit}, {_LANE_BITS})" for bit in range(_LANE_BITS)]
    bits = [
        f"shiftleft(bigint(2 * {pro} > _total), {bit})"
        for bit, pro in enumerate(in_favour)
    ]
    return counts.select(*keys, F.expr(" | ".join(bits)).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def as_long(bits: int) -> Column:
    """A pattern of 64 bits as a literal."""
    return F.lit(bits - (bits >> (BITS - 1) << BITS)).cast("long")


def find_shared_cells(visits: DataFrame) -> DataFrame:
    """The cells with more than one visitor, and their `count`.

    `visits` has distinct rows of a `fingerprint` and the columns that name a cell.
    """
    return (
        visits.groupBy(*visits.drop("fingerprint").columns).count().filter("count > 1")
    )


def close_pairs(
    visits: DataFrame,
    cells: DataFrame,
    radius: int,
    store: Store,
    tile_rows: int = TILE_ROWS,
    reports: Callable[[Column, Column], Column] = lambda a, b: F.lit(True),
) -> DataFrame:
    """The fingerprints `a` < `b` within `radius` bits, once for each cell that `reports` them.

    `cells` holds the stored `shared_cells` of `visits` that are to be searched. A large cell is cut
    into tiles of about `tile_rows`, which meet in many tasks. Candidates are compared within
    arrays, so only true pairs become rows.
    """
    cell = visits.drop("fingerprint").columns
    shared = cells.select(*cell, F.ceil(F.col("count") / tile_rows).alias("tiles"))
    tiles = store(
        lookup_join(visits, shared, cell, "inner")
        .groupBy(
            *cell, "tiles", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("own"))
    )
    left = tiles.selectExpr(
        *cell, "tile AS i", "explode(sequence(tile, tiles - 1)) AS j", "own"
    )
    right = tiles.selectExpr(
        *cell, "explode(sequence(0L, tile)) AS i", "tile AS j", "own others"
    )
    a = F.col("a")
    across_tiles = F.col("i") < F.col("j")
    partners = F.filter(
        "others",
        lambda b: (distance(a, b) <= radius) & (across_tiles | (a < b)) & reports(a, b),
    )
    return (
        left.join(right, [*cell, "i", "j"])
        .select(*cell, "i", "j", "others", F.explode("own").alias("a"))
        .select("a", F.explode(partners).alias("b"))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
