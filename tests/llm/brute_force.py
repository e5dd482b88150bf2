"""Brute-force reference implementations of the corpus jobs. `texts` maps document id to text."""

import hashlib
import re
import string
from collections import Counter

import numpy as np
import tiktoken
import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Each entry is (kind, regex, capture group to check, minimum length of that group).
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sliding_windows(sequence, size):
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def coverage_mask(flags, window_size, length):
    """Return a boolean mask of size `length` marking positions covered by a flagged window."""
    covered = np.zeros(length, bool)
    for start in np.flatnonzero(flags):
        covered[start : start + window_size] = True
    return covered


def repeated_bytes(texts, window_size=400):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    digests = {
        i: list(map(xxhash.xxh3_128_digest, sliding_windows(d, window_size)))
        for i, d in encoded.items()
    }
    counts = Counter(
        digest for doc_digests in digests.values() for digest in doc_digests
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = coverage_mask(
            [counts[digest] > 1 for digest in digests[doc_id]], window_size, len(data)
        )
        n_spans = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = (
            len(data),
            int(duplicate_mask.sum()),
            n_spans,
            sha256(deduplicated),
        )
    return results


def repeated_words(texts, window_size=20):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, flags = tuple(split_words(texts[doc_id])), []
        for window in sliding_windows(words, window_size):
            flags.append(window in seen)
            seen.add(window)
        duplicate_mask = coverage_mask(flags, window_size, len(words))
        deduplicated = " ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id] = (len(words), int(duplicate_mask.sum()), sha256(deduplicated))
    return results


def build_tokenizer(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def quality_statistics(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 8))
    flags = [ngram_counts[ngram] > 1 for ngram in sliding_windows(words, 8)]
    n_repeated_words = int(coverage_mask(flags, 8, len(words)).sum())
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def simhash(words, shingle_size, weight_fn):
    terms = [
        " ".join(term).encode()
        for term in sliding_windows(words, shingle_size) or [words]
        if term
    ]
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in terms], np.uint64)
    signs = 2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
    bit_sums = np.array(list(map(weight_fn, terms)), int) @ signs
    return sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)


def weighted_fingerprint(text):
    return simhash(
        split_words((text or "").lower()), 2, lambda term: min(len(term), 16)
    )


def close_pairs(fingerprints, radius):
    sorted_values = sorted(set(fingerprints))
    bits = np.array([value % 2**64 for value in sorted_values], np.uint64)
    return {
        (a, sorted_values[i + 1 + j])
        for i, a in enumerate(sorted_values)
        for j in np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= radius)
    }


def near_duplicates(texts):
    fingerprints = {
        doc_id: simhash(
            split_words((text or "").translate(_ASCII_LOWER)), 3, lambda term: 1
        )
        for doc_id, text in texts.items()
    }
    component_ids = {
        fingerprints[doc_id]: doc_id for doc_id in sorted(fingerprints, reverse=True)
    }
    edges = close_pairs(component_ids, 2)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {
        doc_id: (f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints.items()
    }


def scan_base_secrets(text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            _SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in findings)
    return (
        counts[0],
        counts[1],
        counts[2],
        sha256(",".join(span for _, _, span in findings)),
    )
