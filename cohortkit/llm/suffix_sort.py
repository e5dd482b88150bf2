"""Distributed merge sort of byte strings using longest common prefix (LCP) lengths.

Tasks sort runs and front-code them before the shuffle: each string is stored as its LCP length
with the previous string plus the remaining suffix. Reducers merge the runs with an LCP-aware loser
tree, which resolves most comparisons from the lengths alone, never rescans a known common prefix,
and yields the LCP of adjacent output strings at no extra cost
(Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020).
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohortkit.llm.batches import to_bytes_array

RUN_SCHEMA = "bucket long, run binary"

# (sort key, payload)
Record = tuple[bytes, bytes]
# (LCP length with the previous key, sort key, payload)
Entry = tuple[int, bytes, bytes]

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_EXHAUSTED = (-1, b"", b"")
_PREFIX_PROBE_BYTES = 16


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first `known` bytes match."""
    limit = min(len(a), len(b))
    for stop in (min(known + _PREFIX_PROBE_BYTES, limit), limit):
        if diff_bits := int.from_bytes(a[known:stop]) ^ int.from_bytes(b[known:stop]):
            return stop - (diff_bits.bit_length() + 7) // 8
        known = stop
    return limit


def front_code(records: Iterable[Record]) -> bytes:
    """Serialise sorted records as a front-coded, compressed run."""
    parts, prev_key = [], b""
    for key, payload in records:
        lcp = common_prefix(prev_key, key)
        suffix = key[lcp:]
        parts += (
            struct.pack(_HEADER_FORMAT, lcp, len(suffix), len(payload)),
            suffix,
            payload,
        )
        prev_key = key
    return zstandard.compress(b"".join(parts), 1)


def read_run(run: bytes) -> Iterator[Entry]:
    """Decompress a front-coded run and yield its decoded entries."""
    data = zstandard.decompress(run)
    key = b""
    offset = 0
    while offset < len(data):
        lcp, suffix_len, payload_len = struct.unpack_from(_HEADER_FORMAT, data, offset)
        payload_start = offset + _HEADER_BYTES + suffix_len
        offset = payload_start + payload_len
        key = key[:lcp] + data[payload_start - suffix_len : payload_start]
        yield lcp, key, data[payload_start:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Perform a k-way merge of sorted runs using an LCP-aware loser tree.

    Each node stores the losing run and its LCP length with the winner. Along the path from the
    previous winner's leaf to the root, all lengths are relative to that winner's key, so the longer
    LCP wins. Keys are compared only when the lengths are equal, starting from that offset.
    """
    num_runs = len(runs)
    heads = [_EXHAUSTED] * num_runs
    # Initialise nodes with a sentinel that always wins, so each stores the first run to reach it.
    losers = [None] * num_runs
    loser_lcps = [math.inf] * num_runs
    pending_runs = list(range(num_runs))
    while pending_runs:
        run_idx = pending_runs.pop()
        heads[run_idx] = next(runs[run_idx], _EXHAUSTED)
        lcp = heads[run_idx][0]
        node = (run_idx + num_runs) >> 1
        while node:
            if lcp < loser_lcps[node]:
                run_idx, losers[node] = losers[node], run_idx
                lcp, loser_lcps[node] = loser_lcps[node], lcp
            elif lcp == loser_lcps[node] and 0 <= lcp < math.inf:
                key = heads[run_idx][1]
                other_key = heads[losers[node]][1]
                loser_lcps[node] = pair_lcp = common_prefix(key, other_key, lcp)
                if key[pair_lcp : pair_lcp + 1] > other_key[pair_lcp : pair_lcp + 1]:
                    run_idx, losers[node] = losers[node], run_idx
            node >>= 1
        if 0 <= lcp < math.inf:
            yield lcp, heads[run_idx][1], heads[run_idx][2]
            pending_runs.append(run_idx)


def encode_runs(runs: Mapping[int, Iterable[Record]]) -> pa.RecordBatch:
    """Encode each bucket's sorted records as one row of a `RUN_SCHEMA` batch."""
    return pa.record_batch(
        {
            "bucket": pa.array(list(runs), pa.int64()),
            "run": pa.array(map(front_code, runs.values()), pa.binary()),
        }
    )


def merge_buckets(
    runs: DataFrame, scan: Callable[[Iterator[Entry]], pa.Table], schema: str
) -> DataFrame:
    """Shuffle encoded runs by bucket, merge them, and apply `scan` to each sorted bucket."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return scan(
            merge_runs([read_run(run) for run in to_bytes_array(bucket["run"])])
        )

    return runs.groupBy("bucket").applyInArrow(merge_bucket, schema)
