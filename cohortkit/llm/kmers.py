"""Find repeated word k-mers and the first occurrence of each.

There is a k-mer for nearly every word in the corpus, so they are shuffled as short fingerprints,
packed into arrays with one row per document block and bucket. Fingerprints may collide: there are
no false negatives, but every reported repeat must be verified against the text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import to_bytes_array, iter_text_blocks

# Walks are split at source positions that are multiples of this, so they can be joined by section.
SECTION_SIZE = 256

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
# An entry packs a fingerprint above a position's low bits. The position's high bits go in `page`.
_PAGE_BITS = 16
_PAGE_OFFSET_MASK = (1 << _PAGE_BITS) - 1

_REQUEST_SCHEMA = (
    "bucket long, doc_id array<long>, page array<int>, entry array<long>, block long"
)
_REPEAT_SCHEMA = (
    "block long, doc_id array<long>, start array<int>,"
    " source_id array<long>, source_start array<int>"
)
_WALK_SCHEMA = (
    "doc_id long, start int, source_id long, source_start int, source_end int, laps int"
)


@dataclass(frozen=True)
class KmerCountConfig:
    """Partitioning for k-mer counting. Fewer `fingerprint_bits` only add collisions to resolve."""

    block_text_bytes: int = 6 << 20
    bucket_text_bytes: int = 10 << 20
    fingerprint_bits: int = 64 - _PAGE_BITS


def find_repeat_walks(corpus: DataFrame, k: int, config: KmerCountConfig) -> DataFrame:
    """Return every k-mer occurrence after the first, merged into walks (consecutive k-mers).

    A walk starting at word `start` of `doc_id` matches the fingerprints that first occur in
    [`source_start`, `source_end`) of `source_id`. `laps` counts back-to-back repeats of that range.
    """
    total_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(total_bytes / config.bucket_text_bytes), 4 * parallelism
    )

    def bucket_kmers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, config.block_text_bytes):
            yield _build_requests(block, k, num_buckets, config.fingerprint_bits)

    def find_repeats(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This is an upper bound on the word count of one bucket's share of the text.
        yield from _find_bucket_repeats(requests, config.bucket_text_bytes // 2)

    return (
        corpus.sortWithinPartitions("doc_id")
        .mapInArrow(bucket_kmers, _REQUEST_SCHEMA)
        .withColumn("owner", F.when(F.col("bucket") == num_buckets, F.col("block")))
        .repartition("bucket", "owner")
        .sortWithinPartitions("bucket", "owner", "block")
        .groupBy("bucket", "owner")
        .applyInArrow(find_repeats, _REPEAT_SCHEMA)
        .groupBy("block")
        .applyInArrow(_build_walks, _WALK_SCHEMA)
    )


def _build_requests(
    block: pa.RecordBatch, k: int, num_buckets: int, bits: int
) -> pa.RecordBatch:
    """Hash-partition the k-mers of a block of documents, sorted by `doc_id`, into buckets.

    Each k-mer is sent to its bucket once per block, regardless of frequency. K-mers that repeat
    within the block also go to an extra block-local bucket. A block's id is its minimum `doc_id`.
    """
    rows, positions, hashes = _kmer_hashes(block["text"], k)
    entries = (hashes >> (64 - bits) << _PAGE_BITS).view(
        np.int64
    ) | positions & _PAGE_OFFSET_MASK
    dup_idx, group_ids = _find_duplicates(hashes)
    first_idx = np.delete(
        np.arange(len(hashes)), dup_idx[_min_by_group(group_ids, dup_idx) < dup_idx]
    )
    emit_idx = np.concatenate([first_idx, dup_idx])
    bucket_ids = np.full(len(emit_idx), num_buckets, np.min_scalar_type(num_buckets))
    bucket_ids[: len(first_idx)] = hashes[first_idx] % num_buckets
    # In the block-local bucket, a k-mer's group id serves as its fingerprint.
    local_entries = group_ids << _PAGE_BITS | positions[dup_idx] & _PAGE_OFFSET_MASK
    order = np.argsort(bucket_ids, kind="stable")
    emit_idx = emit_idx[order]
    doc_ids = block["doc_id"].to_numpy()
    requests = _group_into_lists(
        bucket=bucket_ids[order],
        doc_id=doc_ids[rows[emit_idx]],
        page=positions[emit_idx] >> _PAGE_BITS,
        entry=np.concatenate([entries[first_idx], local_entries])[order],
    )
    return requests.append_column(
        "block", pa.array(np.full(requests.num_rows, doc_ids[0]))
    )


def _kmer_hashes(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word position and polynomial rolling hash of each k-mer."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_array(words.dictionary)), np.uint64
    )

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(rows), base, np.uint64))

    prefix_sums = np.zeros(len(rows) + 1, np.uint64)
    np.cumsum(
        word_hashes[words.indices.to_numpy()] * powers(_HASH_BASE), out=prefix_sums[1:]
    )
    num_windows = max(len(rows) - k + 1, 0)
    hashes = (prefix_sums[k:] - prefix_sums[:num_windows]) * powers(_INVERSE_HASH_BASE)[
        :num_windows
    ]
    starts = np.flatnonzero(rows[:num_windows] == rows[k - 1 :])
    row_starts, rows = np.searchsorted(rows, np.arange(len(texts))), rows[starts]
    return rows, (starts - row_starts[rows]).astype(np.int32), hashes[starts]


def _find_bucket_repeats(
    requests: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's repeated k-mers in this bucket, along with their first occurrences.

    Blocks arrive in ascending order, so a first occurrence is final once its `doc_id` is at most
    the latest block id. When the buffer exceeds `capacity`, repeats of those occurrences are
    flushed early, which keeps a very frequent k-mer from exhausting the task's memory.
    """
    buffer, remaining_capacity = [], capacity
    for batch in requests:
        buffer.append(_unpack_occurrences(batch))
        remaining_capacity -= buffer[-1].num_rows
        if remaining_capacity < 0:
            repeats, keep_mask = _resolve_occurrences(
                pa.Table.from_batches(buffer), batch["block"][-1].as_py()
            )
            yield repeats
            buffer = [pa.concat_batches(buffer).filter(keep_mask)]
            remaining_capacity = max(capacity, buffer[0].num_rows)
    yield _resolve_occurrences(pa.Table.from_batches(buffer), np.iinfo(np.int64).max)[0]


def _unpack_occurrences(requests: pa.RecordBatch) -> pa.RecordBatch:
    entries = _flatten_column(requests, "entry")
    return pa.record_batch(
        {
            "block": requests["block"].take(pc.list_parent_indices(requests["entry"])),
            "doc_id": _flatten_column(requests, "doc_id"),
            "start": _flatten_column(requests, "page") << _PAGE_BITS
            | (entries & _PAGE_OFFSET_MASK).astype(np.int32),
            "fingerprint": entries >> _PAGE_BITS,
        }
    )


def _resolve_occurrences(
    occurrences: pa.Table, max_doc_id: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the repeats of k-mers first seen up to `max_doc_id`, and a mask of the other rows."""
    dup_idx, group_ids = _find_duplicates(occurrences["fingerprint"].to_numpy())
    blocks, doc_ids, starts = (
        occurrences[name].to_numpy()[dup_idx] for name in ("block", "doc_id", "start")
    )

    source_ids = _min_by_group(group_ids, doc_ids)
    source_starts = _min_by_group(
        group_ids, np.where(doc_ids == source_ids, starts, np.iinfo(np.int32).max)
    )
    is_resolved = ((doc_ids != source_ids) | (starts != source_starts)) & (
        source_ids <= max_doc_id
    )
    repeats = _group_into_lists(
        block=blocks[is_resolved],
        doc_id=doc_ids[is_resolved],
        start=starts[is_resolved],
        source_id=source_ids[is_resolved],
        source_start=source_starts[is_resolved],
    )
    keep_mask = np.ones(occurrences.num_rows, bool)
    keep_mask[dup_idx[is_resolved]] = False
    return repeats, keep_mask


def _build_walks(repeats: pa.Table) -> pa.Table:
    """Merge one block's consecutive repeats into walks."""
    doc_ids, ranks = np.unique(
        np.concatenate(
            [_flatten_column(repeats, "doc_id"), _flatten_column(repeats, "source_id")]
        ),
        return_inverse=True,
    )
    starts = np.concatenate(
        [_flatten_column(repeats, "start"), _flatten_column(repeats, "source_start")]
    )
    pairs = (ranks << 32 | starts).reshape(2, -1)
    positions, sources = pairs[:, np.argsort(pairs[0])]
    # The first occurrence within this block may itself repeat a k-mer from another block.
    source_idx = np.searchsorted(positions, sources)
    sources = np.where(positions[source_idx] == sources, sources[source_idx], sources)

    extends_run = (
        (np.diff(positions) == 1)
        & (np.diff(sources) == 1)
        & (sources[1:] % SECTION_SIZE != 0)
    )
    run_starts = np.flatnonzero(np.append(True, ~extends_run))
    lengths = np.diff(run_starts, append=len(positions))
    positions = positions[run_starts]
    sources = sources[run_starts]

    repeats_run = (
        (np.diff(positions) == lengths[1:])
        & (np.diff(sources) == 0)
        & (np.diff(lengths) == 0)
    )
    run_starts = np.flatnonzero(np.append(True, ~repeats_run))
    return pa.table(
        {
            "doc_id": doc_ids[positions[run_starts] >> 32],
            "start": positions[run_starts].astype(np.int32),
            "source_id": doc_ids[sources[run_starts] >> 32],
            "source_start": sources[run_starts].astype(np.int32),
            "source_end": (sources + lengths)[run_starts].astype(np.int32),
            "laps": np.diff(run_starts, append=len(positions)).astype(np.int32),
        }
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of all duplicated values, and group ids shared by equal values.

    Nearly all k-mers are distinct, so a hash table would use many times more memory than a sort.
    """
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return (
        np.flatnonzero(is_duplicate),
        np.unique(values[is_duplicate], return_inverse=True)[1],
    )


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    group_mins = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _group_into_lists(**columns: np.ndarray) -> pa.RecordBatch:
    """Group by consecutive equal values in the first column, collecting the others into lists."""
    (key_name, keys), *value_columns = columns.items()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    offsets = np.append(run_starts, len(keys)).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in value_columns
    }
    return pa.record_batch({key_name: keys[run_starts].astype(np.int64), **lists})


def _flatten_column(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()
