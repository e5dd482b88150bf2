"""Byte-level deduplication of long substrings using a sparse, distributed suffix array.

Each minimum-length window is anchored at its minimizer, which depends only on its own bytes, so
identical windows have their anchors at the same offset. Adjacent windows that share an anchor form
a block. Only the suffixes at anchors are sorted. Each is truncated at the end of its block and
carries its left context: the block's bytes before the anchor. Two blocks share a window if and only
if their matching bytes before and after the anchors add up to at least the minimum length. Hashes
only select and partition the suffixes. Matching compares the actual bytes, so the result is exact.

The array is partitioned by each block's core, the prefix of its suffix that all its windows
contain. To limit skew, the blocks of a hot core are halved until their longer cores differ.
A block that is common across the corpus is added to the array only once; its other occurrences are
matched against that representative within their own sorted runs.
"""

import math
import struct
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, field, replace
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import suffix_sort
from cohortkit.llm.batches import to_bytes_array, iter_text_blocks
from cohortkit.llm.corpus import join_by_doc_id, select_texts, working_tables
from cohortkit.llm.expressions import total_span_length, replace_byte_spans, union
from cohortkit.llm.suffix_sort import Entry, encode_runs, common_prefix
from cohortkit.sources.folder import materialize

MIN_LENGTH = 400

_GRAM_BYTES = 8
_CORE_BYTES = 32
_STRIDE = 1 << 15
_GRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOCATION_FORMAT = "<qi"
_LOCATION_BYTES = struct.calcsize(_LOCATION_FORMAT)
_READ_BYTES = 4 << 20
_HOT_CORES_PER_PASS = 100_000
_MAX_COMMON_BLOCKS = 20_000
_BLOCK_SCHEMA = "core long, width long, suffix binary, before binary, place binary"


@dataclass(frozen=True)
class SuffixSortConfig:
    """Partitioning and skew-handling settings. They never affect the result."""

    run_suffixes: int = 80_000
    bucket_text_bytes: int = 10 << 20
    # Skew threshold: a core is hot above this many distinct blocks, and a block is common above
    # this many occurrences. Both counts are estimated from one in `sample_one_in` documents.
    crowd: int = 16_384
    sample_one_in: int = 512


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    config: SuffixSortConfig = SuffixSortConfig(),
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    All occurrences are removed, including the first and any that overlap within a document. Matches
    never span document boundaries. Returns `doc_id`, `n_bytes`, `n_removed`, the merged `spans`
    removed, and the `kept` UTF-8 bytes, which are binary because a span may split a character.

    A null text is treated as empty, and nothing is removed from texts shorter than `min_length`.
    Rows with a null id are dropped. The rest are deduplicated by id first, so rows that share an id
    do not count as repeats of each other.
    """
    if min_length < _GRAM_BYTES:
        raise ValueError(f"min_length must be at least {_GRAM_BYTES}")
    corpus = select_texts(docs)
    spark = docs.sparkSession
    total_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = math.ceil(total_bytes / config.bucket_text_bytes)
    sorter = _SuffixSorter(
        min_length, max(n_buckets, 4 * spark.sparkContext.defaultParallelism), config
    )

    with working_tables(spark) as store:
        sample = store(corpus.filter(F.xxhash64("doc_id") % config.sample_one_in == 0))
        while hot_cores := _find_hot_cores(sample, sorter):
            sorter = replace(sorter, crowded=sorter.crowded | hot_cores)
        sorter = replace(sorter, common=_find_common_blocks(sample, sorter))
        # Sort so that a retried task emits the same runs as its first attempt.
        sorted_corpus = corpus.sortWithinPartitions("doc_id")
        runs = sorted_corpus.mapInArrow(sorter.sorted_runs, suffix_sort.RUN_SCHEMA)
        matches = suffix_sort.merge_buckets(
            runs, sorter.matches, "doc_id long, start int, end int"
        )
        merged_spans = union(F.collect_list("start"), F.collect_list("end"))
        # Deduplicate first: every run with a common block emits the span of its representative.
        distinct_matches = store(matches.distinct())
        spans_by_doc = materialize(
            distinct_matches.groupBy("doc_id").agg(merged_spans.alias("spans"))
        )

    spans = F.coalesce("spans", F.array())
    return join_by_doc_id(corpus, spans_by_doc, "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        replace_byte_spans(F.col("text"), spans).alias("kept"),
    )


@dataclass(frozen=True)
class _SuffixSorter:
    """The map-side and reduce-side steps of the distributed suffix sort."""

    length: int
    buckets: int
    layout: SuffixSortConfig
    crowded: Set[int] = frozenset()
    # Maps each common block's (suffix, left context) to its representative location in the array.
    common: Mapping[tuple[bytes, bytes], bytes] = field(default_factory=dict)

    @property
    def width(self) -> int:
        """The number of candidate anchor offsets in a window."""
        core_length = max(_GRAM_BYTES, min(_CORE_BYTES, self.length // 4))
        return min(self.length - core_length + 1, _STRIDE)

    def sorted_runs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield sorted runs of suffixes, partitioned by bucket.

        Each run sends at most one copy of a block to that block's bucket. Duplicates are matched
        against the representative in a per-run bucket, so heavily duplicated text causes no skew.
        """
        suffixes = (
            (core_hash % self.buckets, suffix, left_context, location)
            for core_hash, _, suffix, left_context, location in self._suffixes(batches)
        )
        while run := sorted(islice(suffixes, self.layout.run_suffixes)):
            run_bucket = -1 - crc32(run[0][3])
            entries_by_bucket = defaultdict(list)
            for (bucket, suffix, left_context), occurrences in groupby(
                run, itemgetter(0, 1, 2)
            ):
                locations = [block[3] for block in occurrences]
                representative = self.common.get((suffix, left_context), locations[0])
                if representative in locations:
                    entries_by_bucket[bucket].append(
                        (suffix, representative + left_context)
                    )
                else:
                    locations.append(representative)
                if len(locations) > 1:
                    entries_by_bucket[run_bucket] += [
                        (suffix, location + left_context) for location in locations
                    ]
            yield encode_runs(entries_by_bucket)
            del run, entries_by_bucket

    def listed_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one `_BLOCK_SCHEMA` row per block."""
        names = ["core", "width", "suffix", "before", "place"]
        for chunk in batched(self._suffixes(batches), self.layout.run_suffixes):
            yield pa.record_batch(list(zip(*chunk)), names=names)

    def matches(self, entries: Iterator[Entry]) -> pa.Table:
        """Find the repeated spans among a bucket's suffixes, which must be in sorted order."""
        core_length = self.length - self.width + 1
        group = []
        spans = []
        for entry in chain(entries, [(0, b"", b"")]):
            if entry[0] < core_length:
                if len(group) > 1:
                    spans += _find_repeated_spans(group, self.length)
                group = []
            group.append(entry)
        doc_ids, starts, ends = (
            np.array(_coalesce_spans(spans), np.int64).reshape(-1, 3).T
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )

    def _suffixes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
        """Yield each block's core hash, width, suffix, left context and packed location."""
        for rows in iter_text_blocks(batches, _READ_BYTES):
            for doc_id, data in zip(
                rows["doc_id"].to_pylist(), to_bytes_array(rows["text"])
            ):
                for core_hash, width, start, anchor, end in self._blocks(data):
                    location = struct.pack(_LOCATION_FORMAT, doc_id, anchor)
                    yield core_hash, width, data[anchor:end], data[
                        start:anchor
                    ], location

    def _blocks(self, data: bytes) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield each block's core hash, width, start, anchor and end.

        Every window in a block starts fewer than `width` bytes before the anchor.
        """
        length, full_width = self.length, self.width
        for offset in range(0, len(data) - length + 1, _STRIDE):
            blocks = _collapse_periodic_blocks(
                data, _iter_anchored_blocks(data, offset, length, full_width)
            )
            pending = [(full_width, *block) for block in blocks]
            while pending:
                width, start, anchor, end = pending.pop()
                core_hash = crc32(data[anchor : anchor + length - width + 1])
                if width == 1 or core_hash not in self.crowded:
                    yield core_hash, width, start, anchor, end
                    continue
                half = width // 2
                right_block = (half, max(start, anchor - half + 1), anchor, end)
                left_block = (
                    width - half,
                    start,
                    anchor - half,
                    min(end, anchor - half + length),
                )
                pending += [
                    block
                    for block in (right_block, left_block)
                    if block[3] - block[1] >= length
                ]


def _find_hot_cores(sample: DataFrame, sorter: _SuffixSorter) -> set[int]:
    """Return the hashes of the hottest cores whose blocks have yet to be split."""
    counts = (
        sample.mapInArrow(sorter.listed_blocks, _BLOCK_SCHEMA)
        .filter("width > 1")
        .groupBy("core")
        .agg(F.count_distinct(F.xxhash64("suffix", "before")).alias("blocks"))
        .filter(F.col("blocks") * sorter.layout.sample_one_in > sorter.layout.crowd)
    )
    return {
        row.core for row in counts.orderBy(F.desc("blocks")).take(_HOT_CORES_PER_PASS)
    }


def _find_common_blocks(
    sample: DataFrame, sorter: _SuffixSorter
) -> dict[tuple[bytes, bytes], bytes]:
    """Return the most common blocks, each mapped to a representative location."""
    counts = (
        sample.mapInArrow(sorter.listed_blocks, _BLOCK_SCHEMA)
        .filter(F.length("suffix") <= sorter.length)
        .groupBy("suffix", "before")
        .agg(F.min("place").alias("place"), F.count("*").alias("places"))
        .filter(F.col("places") * sorter.layout.sample_one_in > sorter.layout.crowd)
    )
    most_common = counts.orderBy(F.desc("places")).take(_MAX_COMMON_BLOCKS)
    return {
        (bytes(row.suffix), bytes(row.before)): bytes(row.place) for row in most_common
    }


def _iter_anchored_blocks(
    data: bytes, offset: int, length: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, anchor and end of each block in one stride of windows."""
    n_windows = min(_STRIDE, len(data) - length + 1 - offset)
    grams = np.ndarray(n_windows + width - 1, "<u8", data, offset, (1,))
    # Pack the hash into the high bits and the position into the low bits, so that the minimum is
    # the leftmost n-gram with the smallest hash.
    minimizers = (grams * _GRAM_HASH_MULTIPLIER >> 48).astype(np.uint32) << 16
    minimizers |= np.arange(len(grams), dtype=np.uint32)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered_width += step
    starts = [0, *((minimizers[1:] != minimizers[:-1]).nonzero()[0] + 1).tolist()]
    for start, minimizer, stop in zip(
        starts, minimizers[starts].tolist(), [*starts[1:], n_windows]
    ):
        yield offset + start, offset + (minimizer & 0xFFFF), offset + stop - 1 + length


def _collapse_periodic_blocks(
    data: bytes, blocks: Iterable[tuple[int, int, int]]
) -> Iterator[tuple[int, int, int]]:
    """Yield the blocks, collapsing each region with a short period into two blocks that span it.

    Such a region has one identical block per period. The two long blocks are also identical.
    """
    for _, same_shape_blocks in groupby(
        blocks, lambda block: (block[1] - block[0], block[2] - block[0])
    ):
        first, *rest = same_shape_blocks
        if len(rest) > 1:
            period, end = rest[0][0] - first[0], rest[-1][2]
            if data[first[0] : end - period] == data[first[0] + period : end]:
                first = (*first[:2], end - period)
                rest = [(*rest[0][:2], end)]
        yield first
        yield from rest


def _find_repeated_spans(
    group: Sequence[Entry], min_length: int
) -> list[tuple[int, int, int]]:
    """Return (doc_id, start, end) for the repeats around a group of adjacent sorted suffixes.

    Longest common prefix (LCP) intervals are merged from the longest prefix down. Each interval is
    kept sorted by reversed left context, so an entry's best match is always adjacent to it.
    """
    left_lengths = [0] * len(group)
    right_lengths = [0] * len(group)
    interval_stack = []
    for index, (_, _, payload) in enumerate(group):
        interval = [(payload[: _LOCATION_BYTES - 1 : -1], index)]
        next_lcp = group[index + 1][0] if index + 1 < len(group) else 0
        while interval_stack and interval_stack[-1][0] >= next_lcp:
            right_lcp, smaller = interval_stack.pop()
            if len(smaller) > len(interval):
                smaller, interval = interval, smaller
            for context, i in smaller:
                pos = bisect(interval, (context, i))
                for other_context, j in interval[max(pos - 1, 0) : pos + 1]:
                    left_lcp = common_prefix(context, other_context)
                    if left_lcp + right_lcp >= min_length:
                        for k in (i, j):
                            left_lengths[k], right_lengths[k] = max(
                                left_lengths[k], left_lcp
                            ), max(right_lengths[k], right_lcp)
                interval.insert(pos, (context, i))
        interval_stack.append((next_lcp, interval))
    locations = (
        struct.unpack_from(_LOCATION_FORMAT, payload) for _, _, payload in group
    )
    return [
        (doc_id, anchor - left_lcp, anchor + right_lcp)
        for (doc_id, anchor), left_lcp, right_lcp in zip(
            locations, left_lengths, right_lengths
        )
        if right_lcp
    ]


def _coalesce_spans(spans: list[tuple[int, int, int]]) -> list[list[int]]:
    merged = []
    for doc_id, start, end in sorted(spans):
        if merged and merged[-1][0] == doc_id and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([doc_id, start, end])
    return merged
