"""Quality filtering: fixed thresholds, then robust outlier detection per language and source.

Uses only built-in Spark functions and never shuffles individual words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.sql import quoted
from cohortkit.llm import mcd
from cohortkit.llm.corpus import select_texts, exclude_documents, working_tables
from cohortkit.llm.expressions import (
    WORD_PATTERN,
    total_span_length,
    let,
    join_word_slice,
    union,
    split_words,
)
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import materialize

# Feature name -> (SQL expression, minimum deviation assumed for ordinary prose).
# The log and square root transforms stabilize each feature's variance.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / n_words)", 0.06),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.1),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.1),
}
# Features are quantized to multiples of 1 / _RESOLUTION so their sums do not depend on row order.
_RESOLUTION = 1024

_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\x20\x09-\x0D\p{M}]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails the base rules if it is too short or too repetitive."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # Text has heavier tails than a normal distribution, so this is far beyond the usual quantiles.
    max_distance: float = 8.0
    support: float = mcd.SUPPORT_FRACTION
    groups: Sequence[str] = ("lang", "source")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's statistics, `base_failed` flag, robust `distance` and `kept` flag.

    A document that passes the base rules is kept unless its Mahalanobis distance from the passing
    documents in its group exceeds `rules.max_distance`. Texts are deduplicated before fitting, so
    heavily duplicated documents cannot bias the estimate.

    Null texts and texts without words fail the base rules, and failed documents have a null
    distance. A null language or source is grouped like any other value. Groups of three or fewer
    have no outliers. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    stats = materialize(_compute_text_stats(select_texts(docs, *rules.groups), rules))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive
    features = stats.withColumn("base_failed", base_failed).withColumns(
        {
            name: F.expr(
                f"if(base_failed, NULL, rint({formula} * {_RESOLUTION}) / {_RESOLUTION})"
            )
            for name, (formula, _) in _FEATURES.items()
        }
    )
    min_deviations = {
        name: min_deviation for name, (_, min_deviation) in _FEATURES.items()
    }
    with working_tables(docs.sparkSession) as store:
        candidates = features.filter("NOT base_failed").select(
            "group", "text_hash", *min_deviations
        )
        points = store(candidates.distinct().drop("text_hash"))
        estimates = materialize(mcd.fit(points, min_deviations, store, rules.support))

    stat_columns = [
        column for column in stats.columns if column not in ("group", "text_hash")
    ]
    distance = F.sqrt(F.expr(mcd.squared_mahalanobis_distance(list(min_deviations))))
    return (
        lookup_join(features, estimates, ["group"])
        .select(*stat_columns, "base_failed", distance.alias("distance"))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("distance") <= rules.max_distance)
        )
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, deduplicated by id, with all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, rules).filter("NOT kept").select("doc_id")
    )


def _compute_text_stats(corpus: DataFrame, rules: QualityRules) -> DataFrame:
    group_key = F.to_json(
        F.array(*(F.col(quoted(name)).cast("string") for name in rules.groups))
    )
    parsed = corpus.select(
        "doc_id",
        "text",
        group_key.alias("group"),
        split_words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Most characters match none of the patterns counted below, so strip them once up front.
        F.regexp_replace("text", "[a-z ]+", "").alias("unusual"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("unusual", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), rules.repeat_window),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("unusual", F.lit(_UPPERCASE_PATTERN)),
        "n_non_letters": F.regexp_count("unusual", F.lit(_NON_LETTER_PATTERN)),
    }
    return parsed.select(
        "doc_id",
        "group",
        F.xxhash64("text").alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column, size: int) -> Column:
    """Count the words covered by any window of `size` words that occurs more than once.

    Most texts have no repeats, which a cheap distinct count of the window hashes confirms. For the
    rest, windows with equal hashes are compared by their words to rule out collisions.
    """

    def count_covered_words(starts: Column) -> Column:
        return total_span_length(
            union(starts, F.transform(starts, lambda start: start + size))
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _duplicate_key_starts(F.transform(hashes, _window_entry))
        candidates = F.transform(
            candidate_starts,
            lambda pos: _window_entry(join_word_slice(words, pos, size), pos),
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(_duplicate_key_starts(candidates), count_covered_words)
        )

    repeated_count = let(_window_hashes(words, size), count_from_hashes)
    return F.when(F.size(words) > size, repeated_count).otherwise(0)


def _window_hashes(words: Column, size: int) -> Column:
    """Hash each window of `size` words by recursively combining the hashes of its two halves."""
    if size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = size // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = F.size(half_hashes) - step
        left = F.slice(half_hashes, 1, n_windows)
        right = F.slice(half_hashes, step + 1, n_windows)
        return F.zip_with(left, right, lambda a, b: F.shiftleft(a, step).bitwiseXOR(b))

    return let(_window_hashes(words, size - step), combine_halves)


def _window_entry(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_key_starts(entries: Column) -> Column:
    """Return the `start` of each entry whose `key` occurs more than once."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: entry.key.isin(
                F.get(sorted_entries, i - 1).key, F.get(sorted_entries, i + 1).key
            ),
        )

    return let(F.sort_array(entries), keep_duplicates).start
