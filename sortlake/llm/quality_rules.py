"""A ledger of quality rules: every rule is evaluated once, policies are applied to the record.

For each document the ledger holds the measurements and one bit for each
rule that the document fails. A policy is a set of rules, so trying another
one, or asking what a policy would keep without one of its rules, reads the
ledger and no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.llm.textarrays import find_words, folded_bytes, mix, text_blocks, windows


class Rule(NamedTuple):
    """A document fails the rule if ``fails`` (SQL over the measurements) holds."""

    bit: int
    name: str
    fails: str


#: A bit keeps its meaning for ever; new rules get new bits.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * word_chars"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "long_words", "word_chars > 20 * n_words"),
    Rule(5, "some_repeated_phrases", "100 * n_repeat_words > 30 * n_words"),
)
#: Versions of the policy: the rules that a document has to pass.
POLICIES = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "symbols", "repeated_lines", "long_words"),
    "v2": ("too_short", "repeated_phrases", "symbols", "repeated_lines", "long_words", "some_repeated_phrases"),
}
DEFAULT_POLICY = "v1"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_CASED = folded_bytes(b" \t\n\v\f\r", fold_case=False)
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Bytes that begin a character and belong to a word.
_WORD_CHARACTER = (_CASED != 0) & ((np.arange(256) & 0xC0) != 0x80)
_WORD_CHARACTER[0] = True


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(words, n_rows: int) -> np.ndarray:
    """For each row the words inside three-word windows that occur twice or more in it."""
    code, first = windows(words, 3)
    code = mix(code + mix(words.row[first].astype(np.uint64)))
    order = np.argsort(code)
    same = code[order][1:] == code[order][:-1]
    twice = np.zeros(len(code), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.code), bool)
    for k in range(3):
        covered[first[twice] + k] = True
    return np.bincount(words.row[covered], minlength=n_rows)


def _line_counts(text: bytes) -> tuple[int, int]:
    """The lines that hold a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            n = len(block.offsets) - 1
            words = find_words(block, _CASED)
            lines = np.array([_line_counts(block.data[a:b].tobytes())
                              for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]).reshape(-1, 2)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(block.first_row, n),
                "n_words": np.bincount(words.row, minlength=n),
                "word_chars": _sums(_WORD_CHARACTER[block.data], block.offsets),
                "n_symbols": _sums(_SYMBOL[block.data], block.offsets),
                "n_lines": lines[:, 0], "n_dup_lines": lines[:, 1],
                "n_repeat_words": _repeated_words(words, n),
            })


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules`` (a bit for each failed rule) for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has no words and fails ``too_short`` alone. Repeated rows
    are measured once each.
    """
    schema = ", ".join(["doc_id bigint", *(f"{m} bigint" for m in MEASURES)])
    measured = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .mapInArrow(_measure, schema))
    bits = " + ".join(f"IF({r.fails}, {1 << r.bit}L, 0L)" for r in RULES)
    return measured.withColumn("failed_rules", F.expr(bits))


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << r.bit for r in RULES if r.name in POLICIES[policy])


def fails(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a document fails any rule of the policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """For each rule of a policy, the documents that fail it, and those that only it removes.

    The ledger is reduced to one row for each combination of failed rules
    first; an empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    combined = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed"))
                .agg(F.count("*").alias("documents")))
    rules = [r for r in RULES if mask >> r.bit & 1]
    sums = [F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0)).alias(f"{kind}_{r.name}")
            for r in rules for kind, condition in (("fail", F.col("failed").bitwiseAND(F.lit(1 << r.bit)) != 0),
                                                   ("only", F.col("failed") == 1 << r.bit))]
    stack = ", ".join(f"'{r.name}', fail_{r.name}, only_{r.name}" for r in rules)
    return combined.agg(*sums).selectExpr(f"stack({len(rules)}, {stack}) AS (rule, documents_failing, removed_by_it_alone)")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and apply the current policy."""
    return (rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    fails("base").alias("base_failed"), (~fails(DEFAULT_POLICY)).alias("kept"), "failed_rules"))
