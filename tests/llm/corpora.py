"""Small test corpora. All texts and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortkit.frames import create_local_df

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "spans",
        "words",
        "row",
        "partition",
        "group",
        "pool",
        "block",
        "position",
        "epoch",
        "blob",
    ),
    *(
        "fingerprint",
        "kept",
        "term",
        "start",
        "key_0",
        "token_ids",
        "n_tokens",
        "_salt",
        "a.b",
    ),
)
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "lang", "source")),
        ("n_chars", pa.int64()),
        *((name, pa.string()) for name in CONFLICTING_COLUMN_NAMES),
    ]
)


def generate_text(
    n_words, seed, syllables=("ka", "lo", "mi", "tur", "en", "sha", "ob", "ri")
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows():
    """Return edge-case documents as (doc_id, text, lang, source) tuples."""
    passage = generate_text(120, "passage")
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "12345 67 !?",
        "Ünï\u00a0çödé\u2028𝄞 İ\x1c\x85\x00 it's 'll <|endoftext|>  \n\n x ",
        "𝄞é" * 300,
        "z" * 5_000,
        "tick tock " * 700,
        f"é{passage}é",
        f"è{passage}è",
        f"{generate_text(70_000, 'long')} {passage} password = 'hunter2hunter2' {generate_text(400, 'long')}",
        f"𝄞 Token:token:abcdefg API_KEY=\"{'0a' * 16}\" AKIA{'Q' * 15} xAKIA{'Q' * 16} {passage}",
    ]
    rows = [(100_000 + i, text, "en", "src0") for i, text in enumerate(texts)]
    rows += [
        (-5, generate_text(90, 1), None, None),
        (2**62 + 1, generate_text(90, 2), "en", None),
    ]
    rows += [(200_000, generate_text(150, 3), None, "src1")] * 3
    rows += [
        (200_001, text, "en", "src1")
        for text in (None, generate_text(95, 4), generate_text(95, 5))
    ]
    rows += [(None, passage, "en", "src1"), (None, None, None, None)]
    rows += [(300_000 + i, generate_text(100, 6), "en", "src2") for i in range(110)]
    return rows


def write_documents(output_dir: Path, rows) -> str:
    records = [
        dict(
            zip(
                SCHEMA.names,
                [*row, row[1] and len(row[1]) or None, *CONFLICTING_COLUMN_NAMES],
            )
        )
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), output_dir / "documents.parquet"
    )
    return str(output_dir)


def read_parquet_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names[:4])
    return [tuple(row.values()) for row in table.to_pylist()]


def texts_by_id(data_dir):
    """Map each non-null id to its maximum text, matching how the operators deduplicate ids."""
    rows = sorted(read_parquet_rows(data_dir), key=lambda row: (row[1] or "").encode())
    return {doc_id: text for doc_id, text, *_ in rows if doc_id is not None}


def create_documents_df(spark, texts, n_partitions=5):
    """Create a DataFrame from an id-to-text dict, with ids interleaved across partitions."""
    df = create_local_df(spark, texts.items(), "doc_id long, text string")
    return df.repartition(n_partitions, "doc_id")


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *(columns or df.columns[1:])).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {doc_id: tuple(values) for doc_id, *values in rows}
