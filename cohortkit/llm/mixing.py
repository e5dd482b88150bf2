"""Temperature-based mixing: flatten the source distribution, then sample to a token budget."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary
from cohortkit.functions.sql import quoted
from cohortkit.llm.corpus import join_by_doc_id, deduplicate_documents, working_tables
from cohortkit.llm.expressions import split_words
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store, materialize

DRAW_COLUMNS = ("epoch", "position", "n_tokens", "source_weight", "exponent")

_BISECTIONS = 50
_DEFAULT_FLATTENING = 0.75
# With n tokens, sources can have at most sqrt(2 n) distinct sizes. This covers 5e13 tokens.
_MAX_DISTINCT_SIZES = 10_000_000


@dataclass(frozen=True)
class MixTarget:
    """Mixture constraints. `max_epochs` takes precedence over `entropy` if they conflict."""

    # Minimum entropy of the source weights, as a fraction of the entropy of uniform weights.
    # Defaults to 75% of the way from the corpus's own normalized entropy to 1.
    entropy: float | None = None
    # Maximum number of passes over any source.
    max_epochs: float = 4.0
    # Number of tokens to sample. Defaults to the corpus's total token count.
    budget: int | None = None
    seed: int = 42


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count_col: str | None = None
) -> DataFrame:
    """Sample documents, returning one row per draw with the input columns, then `DRAW_COLUMNS`.

    Each `source` gets a `source_weight` proportional to its token share raised to `exponent`, and
    receives that fraction of the budget to within half a document. Its documents are hashed into
    blocks, which are reshuffled every `epoch` and read until the quota is met, so no document
    repeats before all have been sampled. `position` (0 to 1) is a row's relative offset in its
    source's quota: sorted by it, every contiguous slice of the mixture has the target weights.

    `token_count_col` names a column of token counts; by default words are counted. Documents with
    no tokens are never sampled. A null source is treated as a separate source. Existing columns
    named in `DRAW_COLUMNS` are replaced. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    docs = deduplicate_documents(docs)
    token_count = (
        F.col(quoted(token_count_col))
        if token_count_col
        else F.size(split_words("text"))
    )
    source_key = F.to_json(F.array("source")).alias("pool")
    with working_tables(docs.sparkSession) as store:
        doc_lengths = store(
            docs.select(
                "doc_id", source_key, token_count.cast("long").alias("n_tokens")
            )
        )
        doc_lengths = doc_lengths.filter("n_tokens > 0")
        source_stats = store(
            doc_lengths.groupBy("pool").agg(
                F.sum("n_tokens").alias("pool_tokens"),
                # Use sqrt(n) blocks so neither the block count nor the block size overloads a task.
                F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
            )
        )
        samples = materialize(
            _sample_to_quotas(
                doc_lengths, _with_quotas(source_stats, target), target.seed, store
            )
        )
    base_docs = docs.drop(*DRAW_COLUMNS)
    return join_by_doc_id(base_docs, samples).select(
        *map(quoted, base_docs.columns), *DRAW_COLUMNS
    )


def choose_exponent(sources_by_size: Mapping[int, int], target: MixTarget) -> float:
    """Return the exponent closest to 1 that meets the entropy target, subject to `max_epochs`.

    `sources_by_size` maps a token count to the number of sources of that size. The entropy and the
    smallest source's epochs both fall as the exponent rises, so each bound is found by bisection.
    """
    if not sources_by_size:
        return 1.0
    sizes, counts = np.array(sorted(sources_by_size.items()), np.float64).T
    total = counts @ sizes
    budget = total if target.budget is None else target.budget
    if not 0 <= budget <= target.max_epochs * total:
        raise ValueError(
            f"{target.max_epochs} epochs of {total:.0f} tokens cannot give {budget}"
        )

    def weights(exponent: float) -> np.ndarray:
        powers = (sizes / total) ** exponent
        return powers / (counts @ powers)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    def exceeds_max_epochs(exponent: float) -> bool:
        return weights(exponent)[0] * budget > target.max_epochs * sizes[0]

    if target.entropy is None:
        min_entropy = entropy(1) + _DEFAULT_FLATTENING * (entropy(0) - entropy(1))
    else:
        min_entropy = target.entropy * entropy(0)
    entropy_exponent = _bisect_exponent(
        lambda exponent: entropy(exponent) >= min_entropy
    )
    return max(entropy_exponent, _bisect_exponent(exceeds_max_epochs))


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the exponent in [0, 1] at which `predicate` changes from true to false."""
    low, high = 0.0, 1.0
    if predicate(high):
        return high
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return low


def _with_quotas(source_stats: DataFrame, target: MixTarget) -> DataFrame:
    sources_by_size = dict(
        collect_summary(
            source_stats.groupBy("pool_tokens").count(), _MAX_DISTINCT_SIZES
        )
    )
    exponent = choose_exponent(sources_by_size, target)
    total = sum(size * count for size, count in sources_by_size.items())
    normalizer = math.fsum(
        size**exponent * count for size, count in sources_by_size.items()
    )
    weight = F.pow("pool_tokens", exponent) / normalizer
    quota = F.round(weight * (total if target.budget is None else target.budget)).cast(
        "long"
    )
    return source_stats.withColumns(
        {"exponent": F.lit(exponent), "source_weight": weight, "quota": quota}
    )


def _sample_to_quotas(
    doc_lengths: DataFrame, quotas: DataFrame, seed: int, store: Store
) -> DataFrame:
    """Concatenate each source's epochs into a token stream and select documents up to its quota."""
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    block_window = Window.partitionBy("pool", "block").orderBy(doc_hash, "doc_id")
    block_docs = store(
        lookup_join(doc_lengths, quotas, ["pool"], "inner")
        .withColumn("block", F.pmod(doc_hash, "blocks"))
        .withColumn("end_in_block", F.sum("n_tokens").over(block_window))
    )
    block_hash = F.xxhash64("pool", "epoch", "block", F.lit(seed))
    epoch_window = Window.partitionBy("pool", "epoch").orderBy(block_hash, "block")
    preceding_tokens = F.sum("block_tokens").over(epoch_window) - F.col("block_tokens")
    block_offsets = (
        block_docs.groupBy("pool", "block", "pool_tokens", "quota")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.expr("explode(sequence(0, int(quota DIV pool_tokens)))"))
        .withColumn(
            "block_start", F.col("epoch") * F.col("pool_tokens") + preceding_tokens
        )
        .filter("block_start < quota")
        .select("pool", "block", "epoch", "block_start")
    )
    doc_midpoint = F.col("block_start") + F.col("end_in_block") - F.col("n_tokens") / 2
    return (
        block_docs.join(block_offsets, ["pool", "block"])
        .filter(doc_midpoint <= F.col("quota"))
        .withColumn("position", doc_midpoint / F.col("quota"))
        .select("doc_id", *DRAW_COLUMNS)
    )
