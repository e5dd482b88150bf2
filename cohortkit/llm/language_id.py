"""Language identification with a byte-level GRU whose predictions are pooled per document."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary, create_local_df
from cohortkit.llm import gru
from cohortkit.llm.batches import to_bytes_array, iter_text_blocks
from cohortkit.llm.corpus import select_texts

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Texts are split into consecutive segments so that any text length fits the same matrix shape.
_SEGMENT_BYTES = 128
_SEGMENTS_PER_BATCH = 1024
_BLOCK_BYTES = 8 << 20
_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " probabilities map<string, double>, byte_shares map<string, double>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on one excerpt from each of at most `sample_docs` documents.

    Documents are sampled by hash, with an equal quota per language.
    """

    sample_docs: int = 8192
    excerpt_bytes: int = 1024
    units: int = 8
    updates: int = 200
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """GRU weights and the language of each class. `network` is None if `languages` is empty."""

    languages: tuple[str, ...]
    network: gru.GruWeights | None


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, deterministically regardless of data layout.

    Documents with no id, no language or no letters are ignored. If none remain, the returned model
    has no languages.
    """
    labelled = select_texts(docs, "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = dict(
        collect_summary(labelled.groupBy("lang").count(), config.sample_docs)
    )
    if not lang_counts:
        return LanguageModel((), None)
    quota = config.sample_docs // len(lang_counts)
    # Pre-sample with a margin over the quota to keep the ranking window small for large languages.
    fractions = [
        (lang, (2 * quota + 30) / count) for lang, count in lang_counts.items()
    ]
    fractions = create_local_df(
        docs.sparkSession, fractions, "lang string, rate double"
    )

    text_bytes = F.col("text").cast("binary")
    num_offsets = F.greatest(F.length(text_bytes) - config.excerpt_bytes, F.lit(0)) + 1
    start = F.pmod(F.hash("text"), num_offsets) + 1
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), 1 << 52) / (1 << 52)
    sample = (
        labelled.join(F.broadcast(fractions), "lang")
        .filter(sample_key < F.col("rate"))
        .groupBy(
            "lang",
            text_bytes.substr(start, F.lit(config.excerpt_bytes)).alias("excerpt"),
        )
        .agg(F.min(sample_key).alias("draw"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= quota)
    )
    rows = sorted(collect_summary(sample.select("lang", "excerpt"), config.sample_docs))
    class_ids = {
        lang: index
        for index, lang in enumerate(dict.fromkeys(row.lang for row in rows))
    }
    labels = np.array([class_ids[row.lang] for row in rows])
    excerpts = [bytes(row.excerpt) for row in rows]
    network = gru.train(excerpts, labels, config.units, config.updates, config.seed)
    return LanguageModel(tuple(class_ids), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language (`lang_pred`, `score`) per `doc_id` from its full text only.

    `probabilities` holds each language's mean probability over all bytes. `byte_shares` holds the
    fraction of bytes assigned to each language, which reveals multilingual documents. Ties are
    broken alphabetically. Texts that are null or have no letters get `und`, with score 0 and zeros
    in both maps, as do all texts if the model has no languages. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """
    text_or_empty = F.when(
        F.col("text").rlike(_LETTER_PATTERN), F.col("text")
    ).otherwise("")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield _predict_block(block, model)

    return (
        select_texts(docs)
        .withColumn("text", text_or_empty)
        .mapInArrow(predict, _PREDICTION_SCHEMA)
    )


def _predict_block(block: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    mean_probs, byte_shares = _pool_predictions(to_bytes_array(block["text"]), model)
    # Prepend a zero column for `und`, which argmax selects only when all probabilities are zero.
    scores = np.column_stack([np.zeros(block.num_rows), mean_probs])
    offsets = len(model.languages) * np.arange(block.num_rows + 1, dtype=np.int32)
    languages = pa.array(model.languages * block.num_rows, pa.string())
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
                scores.argmax(axis=1)
            ),
            "score": scores.max(axis=1),
            "probabilities": pa.MapArray.from_arrays(
                offsets, languages, mean_probs.ravel()
            ),
            "byte_shares": pa.MapArray.from_arrays(
                offsets, languages, byte_shares.ravel()
            ),
        }
    )


def _pool_predictions(documents: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return the mean probability and the share of byte labels, per document and language."""
    totals = np.zeros((2, len(documents), len(model.languages)))
    if model.network is None:
        return totals
    segments = (
        (row, text_bytes[start : start + _SEGMENT_BYTES])
        for row, text_bytes in enumerate(documents)
        for start in range(0, len(text_bytes), _SEGMENT_BYTES)
    )
    for batch in batched(segments, _SEGMENTS_PER_BATCH):
        rows, sequences = zip(*batch)
        byte_probs = gru.probabilities(
            model.network, gru.pad_sequences(sequences, _SEGMENT_BYTES)
        )
        max_probs = byte_probs.max(axis=0)
        labels = (byte_probs == max_probs) & (max_probs > 0)
        np.add.at(totals[0], list(rows), byte_probs.sum(axis=1).T)
        np.add.at(totals[1], list(rows), labels.sum(axis=1, dtype=np.int16).T)
    sums = totals.sum(axis=2, keepdims=True)
    return np.divide(totals, sums, out=totals, where=sums > 0)
