"""Arrow batches of documents inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows in even blocks, each of at most `block_bytes` of `text` plus one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        count = -(-int(ends[-1]) // block_bytes)
        cuts = np.searchsorted(
            ends, np.linspace(0, ends[-1], count + 1)[1:-1], side="right"
        )
        for start, end in pairwise(np.unique([0, *cuts, batch.num_rows])):
            yield batch.slice(start, end - start)


def to_bytes_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Strings or binary values as `bytes` objects."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from `starts[i]` up to `starts[i] + lengths[i]`, for every i in turn."""
    numbers = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    numbers += np.arange(len(numbers))
    return numbers
