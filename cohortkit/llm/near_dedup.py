"""Near-duplicate detection using SimHash fingerprints and a grid join on their popcounts.

Each fingerprint is embedded as the number of set bits in each of its segments. Flipping a bit
changes one count by one, so the Manhattan distance between two embeddings is a lower bound on the
Hamming distance. A range join on the embedding grid therefore has no false negatives, and candidate
pairs are then verified by exact Hamming distance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import simhash
from cohortkit.llm.corpus import select_texts, exclude_documents, working_tables
from cohortkit.llm.expressions import ascii_lower
from cohortkit.operators.graphs import connected_components
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# At this width, two unrelated fingerprints share a cell with a probability of about 1e-10.
SEGMENT_BITS = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are
    computed over all shingles after ASCII lowercasing, with tied bits set to 0. Texts that are null
    or have no words get fingerprint 0 and are matched like any other. Identical fingerprints are
    deduplicated before the search, however many there are. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    shingles = simhash.explode_shingles(
        select_texts(docs), ["doc_id"], ascii_lower("text"), shingle_words
    )
    with working_tables(docs.sparkSession) as store:
        fingerprints = store(
            simhash.compute_simhash(
                shingles, ["doc_id"], (F.col("term") != "").cast("int")
            )
        )
        min_ids = store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = find_grid_pairs(min_ids, max_distance, segment_bits, store)
        for side in ("a", "b"):
            edges_with_ids = lookup_join(
                edges, min_ids.toDF(side, f"{side}_id"), [side], "inner"
            )
            edges = edges_with_ids.drop(side).withColumnRenamed(f"{side}_id", side)
        components = connected_components(edges, store=store).toDF(
            "first_id", "component"
        )
        component_id = F.coalesce("component", "first_id").alias("component_id")
        groups = store(
            min_ids.join(components, "first_id", "left").select(
                "fingerprint", component_id
            )
        )
        members = lookup_join(fingerprints, groups, ["fingerprint"], "inner")
        return materialize(members.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the minimum id, with all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, groups.filter("doc_id != component_id").select("doc_id")
    )


def find_grid_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    store: Store = materialize,
    tile_rows: int = simhash.TILE_ROWS,
) -> DataFrame:
    """Find all pairs `a` < `b` within `max_distance` bits, among distinct `fingerprint` values.

    Each fingerprint probes the cells within half that Manhattan distance of its embedding, so any
    two within range share an intermediate cell. The probe count grows steeply with the distance;
    above 2, wider segments give fewer probes at the cost of more fingerprints per cell.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16):
        raise ValueError(
            "max_distance must not be negative, and segment_bits is 2, 4, 8 or 16"
        )
    probes = fingerprints.selectExpr(
        "fingerprint", f"{_popcount_embedding(segment_bits)} AS cell"
    )
    for step in range((max_distance + 1) // 2):
        probes = _with_adjacent_cells(probes, segment_bits)
        probes = probes.distinct() if step else probes
    shared_cells = store(simhash.find_shared_cells(probes))
    return simhash.close_pairs(
        probes, shared_cells, max_distance, store, tile_rows
    ).distinct()


def _popcount_embedding(segment_bits: int) -> str:
    """Build SQL for a long in which each segment of `fingerprint` is replaced by its popcount."""
    mask = (1 << segment_bits) - 1
    return " | ".join(
        f"shiftleft(bigint(bit_count(shiftright(fingerprint, {shift}) & {mask})), {shift})"
        for shift in range(0, simhash.BITS, segment_bits)
    )


def _with_adjacent_cells(probes: DataFrame, segment_bits: int) -> DataFrame:
    """Expand each probe to its own cell and the cells where one segment's count differs by one."""
    offsets = [
        (0, 0),
        *(
            (shift, delta)
            for shift in range(0, simhash.BITS, segment_bits)
            for delta in (-1, 1)
        ),
    ]
    offsets_sql = ", ".join(
        f"struct({shift} AS shift, {delta} AS change)" for shift, delta in offsets
    )
    popcount = f"(shiftright(cell, shift) & {(1 << segment_bits) - 1})"
    return (
        probes.selectExpr("*", f"inline(array({offsets_sql}))")
        .filter(f"{popcount} + change BETWEEN 0 AND {segment_bits}")
        .selectExpr(
            "fingerprint",
            f"cell ^ shiftleft({popcount} ^ ({popcount} + change), shift) AS cell",
        )
    )
