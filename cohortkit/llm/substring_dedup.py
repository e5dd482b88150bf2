"""Word-level substring deduplication using a compacted de Bruijn graph.

A k-mer of words is an edge from the node of its first k - 1 words to the node of its last k - 1.
The graph contains the edges that occur more than once, each identified by its source: the document
and position of its first occurrence. Joining the edges to the branching nodes compacts the graph
into unitigs, or non-branching paths. A later occurrence is a walk along consecutive unitigs, and
the whole walk is verified against their text before it is removed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.corpus import join_by_doc_id, select_texts, working_tables
from cohortkit.llm.expressions import (
    complement_spans,
    total_span_length,
    let,
    join_word_slice,
    union,
    split_words,
)
from cohortkit.llm.kmers import SECTION_SIZE, KmerCountConfig, find_repeat_walks
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store, materialize

WINDOW_WORDS = 20

_SECTION_KEY = ["source_id", "section"]
# Returns the text that a run would cover if it started at the given position in its document.
_TextExtractor = Callable[[Column], Column]


def remove_repeated_words(
    docs: DataFrame, k: int = WINDOW_WORDS, config: KmerCountConfig = KmerCountConfig()
) -> DataFrame:
    """Remove every word covered by a sequence of `k` words that also starts at an earlier position.

    Occurrences are ordered by document id, then by position, and the first one is kept. Returns
    `doc_id`, `n_words`, `n_removed`, the merged `spans` removed (as word offsets), and the `kept`
    words joined by spaces.

    A null text is treated as empty, and nothing is removed from texts of fewer than `k` words. Rows
    with a null id are dropped. The rest are deduplicated by id first, so rows that share an id do
    not count as repeats of each other.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    corpus = select_texts(docs)
    with working_tables(docs.sparkSession) as store:
        walks = store(find_repeat_walks(corpus, k, config))
        chains = store(_chain_unitigs(build_unitigs(corpus, walks, k, store), k))
        candidates = _map_walks_to_unitigs(walks, chains, k).unionByName(
            _periodic_runs(walks)
        )
        checked_runs = store(_verified(corpus, candidates, k, store))
        repeated_runs = checked_runs.filter("verified").select("doc_id", "start", "end")
        if not (mismatched_runs := checked_runs.filter("NOT verified")).isEmpty():
            repeated_runs = repeated_runs.unionByName(
                _resolve_hash_collisions(corpus, mismatched_runs, k, store)
            )
        merged_spans = union(
            F.collect_list("start"), F.collect_list(F.col("end") + k - 1)
        )
        spans_by_doc = materialize(
            repeated_runs.groupBy("doc_id").agg(merged_spans.alias("spans"))
        )

    spans = F.coalesce("spans", F.array())
    words = F.col("words")
    retained_slices = F.transform(
        complement_spans(spans, F.size(words)),
        lambda gap: F.slice(words, gap.start + 1, gap.end - gap.start),
    )
    return (
        join_by_doc_id(corpus, spans_by_doc, "left")
        .withColumn("words", split_words("text"))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            total_span_length(spans).alias("n_removed"),
            spans.alias("spans"),
            F.array_join(F.flatten(retained_slices), " ").alias("kept"),
        )
    )


def build_unitigs(
    corpus: DataFrame, walks: DataFrame, k: int, store: Store
) -> DataFrame:
    """Build the unitigs of the repeated k-mer graph, with a row for each section a unitig overlaps.

    A unitig is keyed by `source_id` and `unitig`, the position of its first edge. Each row covers
    the edges in [`first_edge`, `end_edge`) and holds their text as `label`. A unitig also ends
    where the next edge first occurs elsewhere, so that each unitig has a single source.
    """
    source_runs = store(_extract_source_runs(corpus, walks, k, store))
    endpoints = _edge_endpoints(source_runs, k)
    # An internal node has one incoming and one outgoing edge, both at the same source position.
    is_internal = (F.count("*") == 2) & (
        F.bit_xor(F.xxhash64("source_id", "position")) == 0
    )
    nodes = endpoints.groupBy("node").agg(is_internal.alias("is_inside"))
    junctions = store(nodes.filter("NOT is_inside").select("node"))

    source_window = Window.partitionBy("source_id").orderBy("position", "is_tail")
    paths = (
        lookup_join(endpoints, junctions, ["node"], "inner")
        .withColumn("unitig_end", F.lead("position").over(source_window))
        .filter("is_tail")
        .select("source_id", F.col("position").alias("unitig"), "unitig_end")
    )
    sections = F.sequence(
        _section_index(F.col("unitig")), _section_index(F.col("unitig_end") - 1)
    )
    first_edge = F.greatest("start", "unitig")
    end_edge = F.least("end", "unitig_end")
    return (
        paths.withColumn("section", F.explode(sections))
        .join(
            source_runs.withColumn("section", _section_index(F.col("start"))),
            _SECTION_KEY,
        )
        .filter(first_edge < end_edge)
        .select(
            *_SECTION_KEY,
            "unitig",
            first_edge.alias("first_edge"),
            end_edge.alias("end_edge"),
            _slice_label(first_edge - F.col("start"), end_edge - first_edge, k).alias(
                "label"
            ),
        )
    )


def _extract_source_runs(
    corpus: DataFrame, walks: DataFrame, k: int, store: Store
) -> DataFrame:
    """Merge repeated edges into disjoint [`start`, `end`) runs per section, with a text `label`."""
    runs_by_doc = store(
        walks.groupBy("source_id", F.col("source_start").alias("start"))
        .agg(F.max("source_end").alias("end"))
        .repartition("source_id")
        .groupBy("source_id", _section_index(F.col("start")))
        .agg(union(F.collect_list("start"), F.collect_list("end")).alias("runs"))
        .groupBy("source_id")
        .agg(F.flatten(F.collect_list("runs")).alias("runs"))
        .withColumnRenamed("source_id", "doc_id")
    )
    labelled = _read_runs(
        corpus, runs_by_doc, k, lambda run, get_text: get_text(run.start).alias("label")
    )
    return labelled.select(
        F.col("doc_id").alias("source_id"), "run.start", "run.end", "label"
    )


def _edge_endpoints(source_runs: DataFrame, k: int) -> DataFrame:
    """Return the tail and head of every edge, each as a `node` hash and its start `position`."""
    nodes = (
        source_runs.selectExpr(
            "source_id", "start", "end", "split(label, ' ') AS words"
        )
        .withColumn("position", F.explode(F.sequence("start", "end")))
        .withColumn(
            "node", F.expr(f"xxhash64(slice(words, position - start + 1, {k - 1}))")
        )
    )
    return (
        nodes.withColumn("is_tail", F.explode(F.lit([True, False])))
        .filter("if(is_tail, position < end, position > start)")
        .select("node", "is_tail", "source_id", "position")
    )


def _chain_unitigs(unitigs: DataFrame, k: int) -> DataFrame:
    """Concatenate each section's unitigs, in order, into one `label` starting at `first_edge`.

    A frequent passage gains both walks and branches as the corpus grows, so the cost of a walk must
    not depend on how many unitigs it crosses. Overlapping words appear once and gaps are padded
    with empty words, which preserves every word's offset in the source.
    """
    section_window = Window.partitionBy(*_SECTION_KEY).orderBy("first_edge")
    n_words = F.col("end_edge") - F.col("first_edge") + k - 1
    offset_to_next = F.coalesce(
        F.lead("first_edge").over(section_window) - F.col("first_edge"), n_words
    )
    padding = F.repeat(F.lit(" "), F.col("reach") - n_words)
    segment = F.concat(F.expr("substring_index(label, ' ', reach)"), padding)
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("first_edge", segment.alias("piece")))
    )
    label = F.array_join(sorted_segments.piece, " ")
    return (
        unitigs.withColumn("reach", offset_to_next)
        .groupBy(*_SECTION_KEY)
        .agg(F.min("first_edge").alias("first_edge"), label.alias("label"))
    )


def _map_walks_to_unitigs(walks: DataFrame, chains: DataFrame, k: int) -> DataFrame:
    """Return the first period of each walk as one run, with a digest of its unitigs' text."""
    offset = F.col("source_start") - F.col("first_edge")
    n_edges = F.col("source_end") - F.col("source_start")
    walks_by_section = walks.withColumn(
        "section", _section_index(F.col("source_start"))
    )
    run = F.struct(
        "start",
        (F.col("start") + n_edges).alias("end"),
        "source_id",
        "source_start",
        _digest(_slice_label(offset, n_edges, k)).alias("digest"),
    )
    return lookup_join(walks_by_section, chains, _SECTION_KEY, "inner").select(
        "doc_id", run.alias("run")
    )


def _periodic_runs(walks: DataFrame) -> DataFrame:
    """Return all periods of a walk after the first as one run whose source is the walk itself."""
    period = "(source_end - source_start)"
    return walks.filter("laps > 1").selectExpr(
        "doc_id",
        f"""struct(start + {period} AS start, start + laps * {period} AS end,
            doc_id AS source_id, start AS source_start, binary(NULL) AS digest) AS run""",
    )


def _verified(corpus: DataFrame, claims: DataFrame, k: int, store: Store) -> DataFrame:
    """Flag each candidate run in `claims` as `verified` if its text matches its source."""

    def verify(run: Column, get_text: _TextExtractor) -> Column:
        expected_digest = F.coalesce(run.digest, _digest(get_text(run.source_start)))
        return (_digest(get_text(run.start)) == expected_digest).alias("verified")

    runs_by_doc = store(
        claims.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    )
    checked_runs = _read_runs(corpus, runs_by_doc, k, verify)
    return checked_runs.select("doc_id", "run.*", "verified").drop("digest")


def _resolve_hash_collisions(
    corpus: DataFrame, mismatched_runs: DataFrame, k: int, store: Store
) -> DataFrame:
    """Find the true repeats in runs with fingerprint collisions by comparing the k-mers' text.

    Each k-mer in these runs either matches its candidate source, or all its occurrences point to
    the same wrong source and also fail verification. Either way, its first occurrence is among
    these runs and their sources.
    """
    exploded_runs = mismatched_runs.withColumn(
        "step", F.expr("explode(sequence(0, end - start - 1))")
    )
    kmers = exploded_runs.selectExpr(
        "stack(2, doc_id, start + step, source_id, source_start + step) AS (doc_id, start)"
    ).distinct()
    single_edge_runs = F.expr("collect_list(struct(start, start + 1 AS end)) AS runs")
    runs_by_doc = store(kmers.groupBy("doc_id").agg(single_edge_runs))
    kmer_texts = _read_runs(
        corpus, runs_by_doc, k, lambda run, get_text: get_text(run.start).alias("words")
    )
    kmer_texts = store(kmer_texts.select("doc_id", "run.start", "run.end", "words"))
    location = F.struct("doc_id", "start")
    first_occurrences = store(
        kmer_texts.groupBy("words").agg(F.min(location).alias("first"))
    )
    duplicates = lookup_join(kmer_texts, first_occurrences, ["words"], "inner").filter(
        location > F.col("first")
    )
    return duplicates.select("doc_id", "start", "end")


def _read_runs(
    corpus: DataFrame,
    runs_by_doc: DataFrame,
    k: int,
    build_column: Callable[[Column, _TextExtractor], Column],
) -> DataFrame:
    """Explode each document's `runs` into one row per `run`, with the result of `build_column`."""

    def read_run(words: Column, run: Column) -> Column:
        result = build_column(
            run,
            lambda start: join_word_slice(words, start, run.end - run.start + k - 1),
        )
        return F.struct(run.alias("run"), result)

    rows = let(
        split_words("text"),
        lambda words: F.transform("runs", lambda run: read_run(words, run)),
    )
    return join_by_doc_id(corpus, runs_by_doc).select("doc_id", F.inline(rows))


def _slice_label(offset: Column, n_edges: Column, k: int) -> Column:
    return join_word_slice(F.split("label", " "), offset, n_edges + k - 1)


def _section_index(position: Column) -> Column:
    return F.floor(position / SECTION_SIZE)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
