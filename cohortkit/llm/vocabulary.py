"""Byte-level BPE vocabulary loading and word encoding."""

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenizer regex for the rank files: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE vocabulary whose ranks are both token ids and merge priorities. Covers all 256 bytes."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a pre-token as token ids.

        The adjacent pair with the lowest rank is merged first; ties go to the leftmost pair.
        """
        get_rank, size = self.ranks.get, len(word)
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        # Linked list indexed by start offset: each token's end offset (0 once merged into its
        # predecessor) and the previous token's start offset.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, middle, end = heappop(merge_heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, end, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a vocabulary from a file with one base64-encoded token and its rank per line.

    `path` defaults to `DEFAULT_RANK_FILE` under `$TOKENIZER_DIR`. The file only needs to exist
    on the driver.
    """
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    lines = (
        line.split() for line in rank_file.read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{rank_file} is not a byte-level vocabulary: some bytes have no rank"
        )
    return Vocabulary(ranks, pattern)
