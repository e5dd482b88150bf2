"""Distributed byte-level BPE that encodes each distinct word once across the cluster.

Blocks of documents are pre-tokenized into words. Each block's distinct words are hash-partitioned
into buckets, so all requests for a word go to the same task, and even the most frequent word is
sent only once per block. The token ids are shuffled back and joined to the block's layout, which
records the word at each position.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from cohortkit.frames import create_local_df, ensure_parallelism
from cohortkit.functions.sql import quoted
from cohortkit.llm.batches import to_bytes_array, concatenated_ranges, iter_text_blocks
from cohortkit.llm.vocabulary import Vocabulary

BLOCK_BYTES = 8 << 20

# `route` is either a bucket id (non-negative) or a block id (negative).
_REQUEST_SCHEMA = "route long, block long, payload binary, keys binary"
_RESPONSE_SCHEMA = "block long, bucket long, ids binary"
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_WORD_CACHE_SIZE = 1 << 19


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keys: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row's `text`, returning `keys` and `token_ids`. No special tokens are used.

    Every row is encoded, including duplicates and rows with null keys, so a data mixture keeps its
    repeated documents. Null or empty text produces no tokens.

    There are two buckets per shuffle partition. With too few partitions, a bucket can exceed the
    task's word cache, and rare words may be re-encoded.
    """
    num_buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = docs.select(*_alias_keys(keys), F.coalesce("text", F.lit("")).alias("text"))
    schema = (
        df.drop("text").schema.toNullable().add("token_ids", ArrayType(IntegerType()))
    )
    arrow_schema = to_arrow_schema(schema)

    def pretokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(vocabulary.pattern)
        for i, block in enumerate(iter_text_blocks(batches, block_bytes)):
            yield _build_requests(
                block, pattern, num_buckets, TaskContext.get().partitionId() << 32 | i
            )

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_requests(requests, vocabulary)

    def reassemble(layouts: pa.Table, responses: pa.Table) -> pa.Table:
        return _reassemble_block(layouts, responses).cast(arrow_schema)

    # Sort so that a retried task produces the same blocks as its first attempt.
    sorted_df = ensure_parallelism(df).sortWithinPartitions(*df.columns)
    messages = sorted_df.mapInArrow(pretokenize, _REQUEST_SCHEMA).repartition("route")
    # A filter on the partition id is not pushed below the exchange, so both branches share a shuffle.
    is_layout = F.least("route", F.spark_partition_id()) < 0
    responses = (
        messages.where(~is_layout)
        .groupBy("route")
        .applyInArrow(encode_bucket, _RESPONSE_SCHEMA)
    )
    cogrouped = (
        messages.where(is_layout).groupBy("route").cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(reassemble, schema).toDF(*keys, "token_ids")


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's token ids to bytes, returning `keys`, `token_ids` and `decoded`.

    Each row's distinct ids are joined to a vocabulary-sized lookup table of token bytes. The table
    is broadcast, which avoids a shuffle and keeps a row's tokens contiguous. Every row is decoded.
    A null array is treated as empty, and a null or unknown id makes `decoded` null.
    """
    tokens = ((rank, token) for token, rank in vocabulary.ranks.items())
    vocab_df = create_local_df(
        encoded.sparkSession, tokens, "token_id int, piece binary"
    )
    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    df = encoded.select(*_alias_keys(keys), ids)
    # Explode to one row per distinct id. Only the first row also carries the full array.
    zipped = "arrays_zip(array_distinct(token_ids), array(token_ids))"
    exploded = df.selectExpr(
        *df.columns[:-1], f"inline({zipped}) AS (token_id, token_ids)"
    )
    pieces = exploded.join(F.broadcast(vocab_df), "token_id", "left")
    schema = df.schema.toNullable().add("decoded", BinaryType())
    return pieces.mapInArrow(_decode_batches, schema).toDF(
        *keys, "token_ids", "decoded"
    )


def _alias_keys(keys: Sequence[str]) -> list[Column]:
    """Alias the key columns to avoid name collisions with internal columns."""
    return [F.col(quoted(key)).alias(f"key_{i}") for i, key in enumerate(keys)]


def _build_requests(
    block: pa.RecordBatch, pattern: "regex.Pattern", num_buckets: int, block_seed: int
) -> pa.RecordBatch:
    """Build a block's layout message and one request of distinct words per bucket.

    The layout stores each document's word count, each distinct word's bucket, and the word id at
    each position. Word ids are assigned by descending frequency to improve compression.
    """
    word_to_id = defaultdict(count().__next__)
    word_ids = array("i")
    doc_lengths = []
    for text in block["text"].to_pylist():
        doc_words = pattern.findall(text, concurrent=False)
        word_ids.extend(map(word_to_id.__getitem__, doc_words))
        doc_lengths.append(len(doc_words))
    words = list(word_to_id)
    word_ids = np.asarray(word_ids)
    frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")

    requests, bucket_ids = defaultdict(list), []
    for word_id in frequency_order.tolist():
        word = words[word_id].encode()
        bucket_ids.append(crc32(word) % num_buckets)
        requests[bucket_ids[-1]].append(word)
    header = np.array([len(words), *doc_lengths, *bucket_ids], np.int32)
    layout = _pack(
        np.append(header, np.argsort(frequency_order).astype(np.int32)[word_ids])
    )
    block_id = -1 - (xxhash.xxh3_64_intdigest(layout, block_seed) >> 1)

    key_buffer = pa.BufferOutputStream()
    keys = block.drop_columns("text")
    with pa.ipc.new_stream(key_buffer, keys.schema) as writer:
        writer.write_batch(keys)
    payloads = [
        zstandard.compress(_SEPARATOR.join(bucket), 1) for bucket in requests.values()
    ]
    return pa.record_batch(
        {
            "route": [block_id, *requests],
            "block": [block_id] * (len(requests) + 1),
            "payload": [layout, *payloads],
            "keys": [key_buffer.getvalue().to_pybytes(), *[None] * len(requests)],
        }
    )


def _encode_requests(
    requests: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each request's words as `2 * token_id`, adding 1 to flag a word's last token."""

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_with_end_flag(word: bytes) -> bytes:
        flagged_ids = array("i", [2 * token for token in vocabulary.encode_word(word)])
        flagged_ids[-1] += 1
        return flagged_ids.tobytes()

    def encode_payload(payload: bytes) -> bytes:
        words = zstandard.decompress(payload).split(_SEPARATOR)
        return _pack(
            np.frombuffer(b"".join(map(encode_with_end_flag, words)), np.int32)
        )

    for batch in requests:
        ids = pa.array(
            map(encode_payload, to_bytes_array(batch["payload"])), pa.binary()
        )
        yield pa.record_batch(
            {"block": batch["block"], "bucket": batch["route"], "ids": ids}
        )


def _reassemble_block(layouts: pa.Table, responses: pa.Table) -> pa.Table:
    """Reassemble a block's tokenized documents from its layout and encoded words."""
    (message,) = layouts.to_pylist()
    keys = pa.ipc.open_stream(message["keys"]).read_all()
    layout = _unpack(message["payload"])
    doc_lengths, bucket_ids, word_ids = np.split(
        layout[1:], [keys.num_rows, keys.num_rows + layout[0]]
    )

    payloads = map(_unpack, to_bytes_array(responses.sort_by("bucket")["ids"]))
    flagged_ids = np.concatenate([np.empty(0, np.int32), *payloads])
    word_ends = np.flatnonzero(flagged_ids & 1) + 1
    starts, token_counts = np.empty((2, len(bucket_ids)), np.int32)
    response_order = np.argsort(bucket_ids, kind="stable")
    token_counts[response_order] = np.diff(word_ends, prepend=0)
    starts[response_order] = word_ends - token_counts[response_order]

    token_counts = token_counts[word_ids]
    ids = (flagged_ids >> 1)[concatenated_ranges(starts[word_ids], token_counts)]
    offsets = np.append(0, np.cumsum(token_counts))[
        np.append(0, np.cumsum(doc_lengths))
    ]
    return keys.append_column(
        "token_ids", pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    )


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode documents that may span batches. A non-null `token_ids` marks a document's start."""
    pending = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["token_ids"].is_valid())
        if pending and len(doc_starts):
            yield _decode_documents(
                pa.concat_batches([*pending, batch.slice(0, doc_starts[0])])
            )
            batch, pending = batch.slice(doc_starts[0]), []
        pending.append(batch)
    if pending:
        yield _decode_documents(pa.concat_batches(pending))


def _decode_documents(joined: pa.RecordBatch) -> pa.RecordBatch:
    """Decode complete documents by looking up and concatenating the bytes of each token."""
    docs = joined.drop_columns(["token_id", "piece"]).filter(
        joined["token_ids"].is_valid()
    )
    ids = docs["token_ids"]
    pieces = joined["piece"].take(pc.index_in(ids.flatten(), joined["token_id"]))
    doc_pieces = pa.ListArray.from_arrays(ids.offsets, pieces)
    return docs.append_column(
        "decoded", pc.binary_join(doc_pieces, pa.scalar(b"", pieces.type))
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit integers after a byte shuffle that groups bytes of equal significance."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 4).T.ravel(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view(np.int32).ravel()
