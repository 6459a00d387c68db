"""Remove passages that an earlier document already holds.

Texts are cut into chunks where their content says so: a gear hash rolls over
the bytes, and a chunk ends at white space where the hash is small. Where there
has been no white space for a while, as in Chinese or Thai, it can end after any
character. The hash depends on the last sixteen bytes only, so an insertion moves
no cut beyond the next one, and a copied passage falls into the same chunks
wherever it stands. Chunks are known by a 96-bit digest; the document with the
smallest id keeps a chunk. Elsewhere a run of repeated chunks is removed if it
is long enough to be a copied passage and no chance match of a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.llm.textarrays import Block, mix, text_blocks

#: One white space in so many ends a chunk.
SPACES_PER_CHUNK = 6
#: After so many bytes without white space, one character in so many ends a chunk.
UNSPACED_BYTES, CHARACTERS_PER_CHUNK = 48, 12
#: A chunk without a cut ends after so many bytes.
MAX_CHUNK = 4096
#: Shorter runs of repeated chunks stay.
MIN_REMOVED_BYTES = 80

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


def _cuts(block: Block) -> np.ndarray:
    """Where chunks begin and end in a block of texts, ends of texts included."""
    data, offsets = block.data, block.offsets
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8):  # sums twice as many bytes each time: 16 in the end
        longer = gear.copy()
        longer[shift:] += gear[:-shift] << np.uint16(shift)
        gear = longer
    space = _SPACE[data]
    ends = space & (gear < 65536 // SPACES_PER_CHUNK)
    border = np.unique(np.concatenate((np.flatnonzero(space) + 1, offsets)))
    for run in np.flatnonzero(np.diff(border) > UNSPACED_BYTES):
        own = slice(border[run] + UNSPACED_BYTES - 1, border[run + 1])
        last = np.append(data[own][1:] & 0xC0 != 0x80, True)
        ends[own] |= last & (gear[own] < 65536 // CHARACTERS_PER_CHUNK)
    cut = np.flatnonzero(ends)
    # The hash of a text's first bytes would depend on the text before it.
    cut = cut[cut - offsets[np.searchsorted(offsets, cut, side="right") - 1] >= 16] + 1
    cut = np.unique(np.concatenate((cut, offsets)))
    parts = -(-np.diff(cut) // MAX_CHUNK)
    if len(parts) and parts.max() > 1:
        first = np.repeat(np.cumsum(parts) - parts, parts)
        cut = np.append(np.repeat(cut[:-1], parts) + (np.arange(parts.sum()) - first) * MAX_CHUNK, cut[-1])
    return cut


def _digests(data: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit and a 32-bit hash of each chunk."""
    size = np.diff(cut)
    place = np.arange(len(data)) - np.repeat(cut[:-1], size)
    value = mix((place.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1))
    first = np.add.reduceat(value, cut[:-1])
    second = np.bitwise_xor.reduceat(value * np.uint64(0xD6E8FEB86659FD93), cut[:-1])
    return mix(first).view(np.int64), (mix(second) >> np.uint64(33)).astype(np.int32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), 1 << 20):
            cut = _cuts(block)
            if len(cut) < 2:
                continue
            digest, check = _digests(block.data, cut)
            row = np.searchsorted(block.offsets, cut[:-1], side="right") - 1
            start = cut[:-1] - block.offsets[row]
            own = pa.array(block.first_row + row)
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(own), "version": batch.column("version").take(own),
                                   "digest": digest, "check": check, "start": start.astype(np.int32),
                                   "size": np.diff(cut).astype(np.int32)})


def _runs(spans: list[dict], removable: bool) -> list[tuple[int, int]]:
    """Runs of adjoining chunks of at least MIN_REMOVED_BYTES."""
    runs: list[list[int]] = []
    for start, size in sorted({(s["start"], s["size"]) for s in spans if s["removable"] or not removable}):
        if runs and runs[-1][1] == start:
            runs[-1][1] = start + size
        else:
            runs.append([start, start + size])
    return [(a, b) for a, b in runs if b - a >= MIN_REMOVED_BYTES]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, shared, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            raw, left, at = (text or "").encode(), [], 0
            gone = _runs(spans or [], removable=True)
            for a, b in gone:
                left.append(raw[at:a])
                at = b
            # A chunk that had to end at MAX_CHUNK may have split a character.
            texts.append(text if not gone else b"".join([*left, raw[at:]]).decode(errors="ignore"))
            shared.append(sum(b - a for a, b in _runs(spans or [], removable=False)))
            removed.append(sum(b - a for a, b in gone))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                               "shared_bytes": pa.array(shared, pa.int64()), "removed_bytes": pa.array(removed, pa.int64())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, shared_bytes, removed_bytes`` for each row of ``docs`` (``doc_id, text``; others are ignored).

    ``text`` is without the passages that a document with a smaller id holds;
    ``shared_bytes`` counts all bytes in passages that other documents hold
    too, before or after. An exact copy of an earlier document becomes empty.
    Rows with the same id count as one document and never remove each
    other's text. Null texts stay null; rows without an id stay as they are.
    """
    texts = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .withColumn("version", F.xxhash64("text")))
    chunks = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        _chunks, "doc_id bigint, version bigint, digest bigint, check int, start int, size int")
    repeated = (chunks.groupBy("digest", "check").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                .where("keeper < last").select("digest", "check", "keeper"))
    spans = (chunks.join(repeated, ["digest", "check"])
             .groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("start", "size", (F.col("keeper") < F.col("doc_id")).alias("removable")))
                  .alias("spans")))
    return (texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id bigint, text string, shared_bytes bigint, removed_bytes bigint"))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of earlier ones."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
