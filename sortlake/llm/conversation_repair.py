"""Repair conversations with lost, empty, repeated or cut turns and wrong roles.

1. Each turn gets a one-byte summary: its role and its first fault.
2. The turns of a conversation meet in one task as these bytes, without their
   texts. There :mod:`sortlake.llm.edit_audit` finds the cheapest edits.
3. The texts pass by the edits once, in order, and come out repaired.

No task ever holds the texts of a whole conversation. It holds about 130 bytes
for each turn of the conversation it is at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortlake.llm.edit_audit import ASSISTANT, BLANK, DUPLICATE, OTHER, SYSTEM, TRUNCATED, USER, common_audit, role_after

_SPACE = " \t\n\v\f\r"
_REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string")
_REPAIRED = "conv_id bigint, place bigint, turn bigint, role string, text string, edit string"
#: Turns of one number stand in the order of role and text. Texts that begin alike are told apart by their digest.
_ORDER = ("turn", "role", "beginning", "digest")
_LEGAL = np.zeros((4, 4), bool)
_LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True


def _summarised(turns: DataFrame) -> DataFrame:
    """The turns with their order and ``summary``, the byte that their repair depends on."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    own = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                       text("role").alias("role"), text("text").alias("text"))
    own = own.withColumns({"beginning": F.left("text", F.lit(64)), "digest": F.unhex(F.md5("text"))})
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    trimmed = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(trimmed == "", BLANK).when(earlier, DUPLICATE)
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0))
    return own.withColumn("ended", trimmed).withColumn("summary", 4 * _role(F.left("role", F.lit(1))) + fault).drop("ended")


def _role(initial: Column) -> Column:
    return F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)


class _Conversation:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.summaries = conv_id, bytearray()
        self.first, self.last, self.numbers = None, None, 0

    def read(self, summaries: np.ndarray, numbers: np.ndarray) -> None:
        """Take further turns. ``numbers``: those turn numbers that are not null, ascending."""
        self.summaries += summaries.tobytes()
        if len(numbers):
            self.numbers += int(np.count_nonzero(np.diff(numbers))) + (self.last != numbers[0])
            self.first = int(numbers[0]) if self.first is None else self.first
            self.last = int(numbers[-1])

    def report(self) -> tuple:
        roles, faults = np.divmod(np.frombuffer(self.summaries, np.uint8), 4)
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        counts = np.bincount(faults, minlength=4)
        illegal = np.count_nonzero(~_LEGAL[roles[:-1], roles[1:]])
        cost, audit = common_audit(bytes(self.summaries))
        return (self.conv_id, gaps, int(counts[BLANK]), int(counts[DUPLICATE]), int(counts[TRUNCATED]), int(illegal), cost, audit)


def _rows(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.record_batch({k: pa.array(v, t) for (k, t), v in zip(kinds.items(), columns, strict=True)})


_REPORT_KINDS = {c.split()[0]: pa.string() if c.endswith("string") else pa.int64() for c in _REPORT.split(", ")}
_REPAIRED_KINDS = {c.split()[0]: pa.string() if c.endswith("string") else pa.int64() for c in _REPAIRED.split(", ")}


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation of the sorted turns."""
    open_one = None
    for batch in batches:
        done = []
        missing = batch.column("conv_id").is_null().to_numpy(zero_copy_only=False)
        ids = batch.column("conv_id").fill_null(0).to_numpy()
        summaries = batch.column("summary").cast(pa.uint8()).to_numpy()
        turns = batch.column("turn")
        numbered = turns.is_valid().to_numpy(zero_copy_only=False)
        numbers = turns.fill_null(0).to_numpy()
        new = np.flatnonzero((ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])) + 1
        borders = [0, *new.tolist(), len(ids)] if len(ids) else []
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            conv_id = None if missing[a] else int(ids[a])
            if open_one is None or open_one.conv_id != conv_id:
                if open_one is not None:
                    done.append(open_one.report())
                open_one = _Conversation(conv_id)
            open_one.read(summaries[a:b], numbers[a:b][numbered[a:b]])
        yield _rows(done, _REPORT_KINDS)
    if open_one is not None:
        yield _rows([open_one.report()], _REPORT_KINDS)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns stand in the order of their numbers, null first. Returns one row
    for each conversation: conv_id, gaps (missing turn numbers), blank,
    duplicate and truncated (turns whose first fault it is), illegal (pairs
    of neighbours whose roles may not follow each other), cost, and audit, a
    letter for each edit: K keeps a turn, R gives it the other role, D
    deletes it and I inserts an empty one. Null roles and texts are empty;
    turns without a conversation id form one conversation. An empty table has
    no conversations.
    """
    sorted_turns = (_summarised(turns).select("conv_id", *_ORDER, "summary").repartition("conv_id")
                    .sortWithinPartitions("conv_id", *_ORDER, "summary"))
    return sorted_turns.select("conv_id", "turn", "summary").mapInArrow(_find_edits, _REPORT)


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from sorted rows: a conversation's audit comes before its turns."""
    conv_id, edits, at, place, last = None, "", 0, 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, last
        while edits[at : at + 1] == "I":
            at, place, last = at + 1, place + 1, role_after(last)
            yield conv_id, place, None, last, "", "I"

    for batch in batches:
        rows: list[tuple] = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "audit")]
        for own, turn, role, text, audit in zip(*columns, strict=True):
            if audit is not None:
                rows += inserted()
                conv_id, edits, at, place, last = own, audit, 0, 0, ""
                continue
            rows += inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                last = role_after(last) if edit == "R" else role
                place += 1
                rows.append((conv_id, place, turn, last, text, edit))
        yield _rows(rows, _REPAIRED_KINDS)
    yield _rows(list(inserted()), _REPAIRED_KINDS)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns left after the edits of ``audits``, a result of :func:`audit_conversations` for the same turns.

    Returns conv_id, place (from 1), turn (null if inserted), role, text and
    edit. The turns of a conversation follow each other in order within one
    partition. A conversation whose turns are all deleted has no rows.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    texts = _summarised(turns).select("conv_id", F.lit(1).alias("part"), *_ORDER, "text", nothing("string").alias("audit"))
    edits = audits.select("conv_id", F.lit(0).alias("part"), nothing("bigint").alias("turn"), nothing("string").alias("role"),
                          nothing("string").alias("beginning"), nothing("binary").alias("digest"),
                          nothing("string").alias("text"), "audit")
    return (texts.unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", "part", *_ORDER)
            .select("conv_id", "turn", "role", "text", "audit").mapInArrow(_apply_edits, _REPAIRED))
