"""Incremental secret scanning: each distinct text is scanned once per rule, across runs.

Every version of a file or document is a blob, identified by the SHA-256 of its content. A ledger
records which rule versions each blob has been scanned with, and where they matched. The ledger
stores no text. Uses only built-in Spark functions.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.sql import quoted
from cohortkit.llm.corpus import (
    join_by_doc_id,
    prefilter_for_join,
    deduplicate_documents,
    working_tables,
)
from cohortkit.llm.expressions import replace_byte_spans, union
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Folder, materialize

REDACTION = "[SECRET]"

_ENTRY_SCHEMA = (
    "blob binary, rule_versions array<string>, findings array<struct<"
    "rule_version: string, start: int, end: int, byte_start: int, byte_end: int>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    `pattern` must never produce an empty match. A match is reported only if its capture `group`
    has at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to sensitive names, long hexadecimal strings, and well-known credential formats.
RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)


@dataclass(frozen=True)
class ScanLedger:
    """An append-only scan history. Each scan adds a table, visible only once fully written."""

    folder: Folder

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the applied `rule_versions` and `findings`."""
        paths = [self.folder.path(name) for name in self._tables()]
        return self.folder.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def append(self, entries: DataFrame) -> None:
        name = f"scan-{uuid.uuid4().hex}"
        self.folder.write_table(name, entries)
        self.folder.publish_version({"tables": [*self._tables(), name]})

    def _tables(self) -> list[str]:
        return (self.folder.latest_version() or {"tables": []})["tables"]


def find_secrets(
    docs: DataFrame,
    ledger: ScanLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's `keys` (e.g. path and revision) and the `blob` and `findings` of its `text`.

    Only (blob, rule version) pairs missing from the ledger are scanned, then appended to it.
    Each finding has a `kind` and a span in both code points and bytes. Findings are sorted by start
    offset, then by rule order.

    Returns one row per input row, including duplicates and rows with null keys. A null text is
    treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    content_hash = F.unhex(F.sha2(text, 256)).alias("blob")
    doc_blobs = materialize(
        docs.select(F.struct(*map(quoted, keys)).alias("path"), content_hash)
    )
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")

    with working_tables(docs.sparkSession) as store:
        applied_versions = F.flatten(F.collect_list("rule_versions")).alias("applied")
        pending = store(
            doc_blobs.select("blob")
            .distinct()
            .join(
                ledger.entries().groupBy("blob").agg(applied_versions), "blob", "left"
            )
            .select(
                "blob",
                F.array_except(rule_versions, F.coalesce("applied", F.array())).alias(
                    "due"
                ),
            )
            .filter(F.size("due") > 0)
        )
        if not pending.isEmpty():
            blobs = prefilter_for_join(
                docs.select(content_hash, text.alias("text")), pending, "blob"
            )
            ledger.append(
                _scan_blobs(blobs.dropDuplicates(["blob"]).join(pending, "blob"), rules)
            )

    rank = F.array_position(rule_versions, F.col("rule_version")).cast("int")
    kind = F.get(F.lit([rule.kind for rule in rules]).cast("array<string>"), rank - 1)
    finding = F.struct("start", "rank", "kind", "end", "byte_start", "byte_end")
    findings = materialize(
        ledger.entries()
        .select("blob", F.inline("findings"))
        .withColumns({"rank": rank, "kind": kind})
        .filter("rank > 0")
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(finding)).alias("findings"))
    )
    return lookup_join(doc_blobs, findings, ["blob"]).select(
        "path.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def redact_secrets(
    docs: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[Rule] = RULES,
    replacement: str = REDACTION,
) -> DataFrame:
    """Replace each merged span of findings with `replacement`, preserving all columns.

    Texts without findings, including null texts, are unchanged. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """
    docs = deduplicate_documents(docs)
    flagged_docs = find_secrets(docs, ledger, rules=rules).filter(
        F.size("findings") > 0
    )
    spans = union(F.col("findings.byte_start"), F.col("findings.byte_end"))
    redactions = materialize(flagged_docs.select("doc_id", spans.alias("spans")))
    redacted = replace_byte_spans(docs["text"], redactions["spans"], replacement).cast(
        "string"
    )
    text = (
        F.when(redactions["spans"].isNull(), docs["text"])
        .otherwise(redacted)
        .alias("text")
    )
    columns = [text if name == "text" else docs[quoted(name)] for name in docs.columns]
    return join_by_doc_id(docs, redactions, "left").select(*columns)


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's `text` with the pending rule versions in `due` and return ledger entries."""
    matches = F.flatten(
        F.array_compact(F.array(*map(_match_offsets, dict.fromkeys(rules))))
    )
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end, byte_end = (
        F.sum(column).over(cumulative_window).cast("int")
        for column in ("advance", "byte_advance")
    )
    finding = F.struct(
        "rule_version",
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        (byte_end - F.col("byte_length")).alias("byte_start"),
        byte_end.alias("byte_end"),
    )
    return (
        blobs.select("blob", "due", F.inline_outer(matches))
        .select("blob", "due", F.when(F.col("counts"), finding).alias("finding"))
        .groupBy("blob", F.col("due").alias("rule_versions"))
        .agg(F.collect_list("finding").alias("findings"))
    )


def _match_offsets(rule: Rule) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match.

    The result is null if the rule is not pending or does not match.
    """
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(segment.value) >= rule.min_length).alias("counts"),
            F.length(segment.match).alias("length"),
            F.octet_length(segment.match).alias("byte_length"),
            (F.length(segment.gap) + F.length(segment.match)).alias("advance"),
            (F.octet_length(segment.gap) + F.octet_length(segment.match)).alias(
                "byte_advance"
            ),
        )

    should_extract = F.array_contains("due", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return F.when(
        should_extract,
        F.transform(
            F.filter(segments, lambda s: s.match.isNotNull()), build_match_struct
        ),
    )
