"""Find and cut out benchmark passages in training documents.

Each benchmark text is a set of windows: every run of ten words, or the
whole text if it is shorter. The hashes of all windows go to every executor
as one sorted array, which the windows of the documents are looked up in;
each hit is then confirmed word by word. A benchmark is a small, fixed test
set, but its size is checked: above ``max_broadcast`` windows, the documents'
windows meet the benchmark's in a join instead.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.llm.textarrays import Block, Words, find_words, folded_bytes, text_blocks, windows

WINDOW_WORDS = 10
#: Above so many benchmark windows (about 150 bytes each in every worker) a join replaces the broadcast.
MAX_BROADCAST = 1_000_000
#: Words are runs of digits, letters and anything beyond ASCII.
WORD_BYTES = folded_bytes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_REPORT = ("doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
           "contaminated boolean, hit_spans array<struct<first_byte: bigint, end_byte: bigint>>")


def _phrase(block: Block, words: Words, first: int, size: int) -> bytes:
    """The folded words of a window, parted by single spaces."""
    return b" ".join(WORD_BYTES[block.data[a:b]].tobytes()
                     for a, b in zip(words.start[first : first + size], words.end[first : first + size], strict=True))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of each item: its hash, its words and the item's id."""
    for batch in batches:
        ids = batch.column("item_id").to_pylist()
        for block in text_blocks(batch.column("text")):
            words = find_words(block, WORD_BYTES)
            counts = np.bincount(words.row, minlength=len(block.offsets) - 1)
            rows = []
            for size in range(1, WINDOW_WORDS + 1):
                code, first = windows(words, size)
                for c, f in zip(code, first, strict=True):
                    if size == WINDOW_WORDS or counts[words.row[f]] == size:
                        rows.append((int(c.view(np.int64)), size, _phrase(block, words, f, size),
                                     ids[block.first_row + words.row[f]]))
            code, size, phrase, item = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.record_batch({"code": pa.array(code, pa.int64()), "size": pa.array(size, pa.int32()),
                                   "phrase": pa.array(phrase, pa.binary()), "item": pa.array(item, pa.string())})


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``code, size, phrase, items``: every distinct window of a table ``item_id, text``.

    Windows of items without an id count; only the id is missing from ``items``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return (items.mapInArrow(_item_windows, "code bigint, size int, phrase binary, item string")
            .groupBy("code", "size", "phrase").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _report(doc_id, block: Block, words: Words, low: int, high: int, hits: list[tuple[int, int, list[str]]]) -> tuple:
    """A document's row from its hits (first word, words, items)."""
    change = np.zeros(high - low + 1, np.int64)
    for first, size, _ in hits:
        change[first - low] += 1
        change[first - low + size] -= 1
    hit = np.cumsum(change[:-1]) > 0
    border = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    base = int(block.offsets[words.row[low]]) if high > low else 0
    spans = [{"first_byte": int(words.start[low + a]) - base, "end_byte": int(words.end[low + b - 1]) - base}
             for a, b in border.reshape(-1, 2)]
    items = sorted({i for _, _, own in hits for i in own})
    return (doc_id, high - low, int(hit.sum()), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(),
            bool(hits), spans)


def _scan(known: Broadcast, filtering: bool):
    """A function for mapInArrow that looks all windows of its texts up in ``known``.

    It returns the report, or the rows of its input that are clean.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = {bytes(p): items for _, _, p, items in known.value}
        codes = defaultdict(list)
        for code, size, _, _ in known.value:
            codes[size].append(code)
        sorted_codes = {size: np.unique(np.array(c, np.int64).view(np.uint64)) for size, c in codes.items()}
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = []
            for block in text_blocks(batch.column("text")):
                words = find_words(block, WORD_BYTES)
                hits = defaultdict(list)
                for size, own in sorted_codes.items():
                    code, first = windows(words, size)
                    at = np.minimum(np.searchsorted(own, code), len(own) - 1)
                    for f in first[own[at] == code]:
                        if (items := phrases.get(_phrase(block, words, f, size))) is not None:
                            hits[int(words.row[f])].append((int(f), size, items))
                border = np.searchsorted(words.row, np.arange(len(block.offsets)))
                rows += [_report(ids[block.first_row + r], block, words, border[r], border[r + 1], hits.get(r, []))
                         for r in range(len(block.offsets) - 1)]
            if filtering:
                yield batch.filter(pa.array([not r[5] for r in rows], pa.bool_()))
            elif rows:
                yield _rows_to_batch(rows)

    return scan


def _rows_to_batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.struct([("first_byte", pa.int64()), ("end_byte", pa.int64())])
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_hit": pa.int64(), "n_items": pa.int64(),
             "items_sha256": pa.string(), "contaminated": pa.bool_(), "hit_spans": pa.list_(span)}
    return pa.record_batch({k: pa.array(v, t) for (k, t), v in zip(kinds.items(), zip(*rows, strict=True), strict=True)})


def _document_windows(sizes: list[int]):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row_key").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                words = find_words(block, WORD_BYTES)
                border = np.searchsorted(words.row, np.arange(len(block.offsets)))
                for size in sizes:
                    code, first = windows(words, size)
                    own = words.row[first]
                    phrase = [_phrase(block, words, f, size) for f in first]
                    yield pa.record_batch({"row_key": rows[block.first_row + own], "code": code.view(np.int64),
                                           "phrase": pa.array(phrase, pa.binary()),
                                           "first": first - border[own], "size": np.full(len(first), size, np.int32)})

    return emit


def _report_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hits = batch.column("doc_id").to_pylist(), batch.column("hits")
        for block in text_blocks(batch.column("text")):
            words = find_words(block, WORD_BYTES)
            border = np.searchsorted(words.row, np.arange(len(block.offsets)))
            rows = []
            for r in range(len(block.offsets) - 1):
                own = hits[block.first_row + r].as_py() or []
                rows.append(_report(ids[block.first_row + r], block, words, border[r], border[r + 1],
                                    [(int(border[r]) + h["first"], h["size"], h["items"]) for h in own]))
            yield _rows_to_batch(rows)


def _sent(benchmark: DataFrame, max_broadcast: int) -> tuple[DataFrame, Broadcast | None]:
    """The benchmark's windows, and a broadcast copy if they are few enough."""
    known = benchmark_windows(benchmark)
    rows = known.limit(max_broadcast + 1).collect()
    if len(rows) > max_broadcast:
        return known, None
    return known, benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])


def _joined_hits(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``row_key, hits``: the windows of ``known`` in each of ``texts`` (``row_key, text``) that holds any."""
    sizes = [r[0] for r in known.select("size").distinct().collect()]
    return (texts.distinct()
            .mapInArrow(_document_windows(sizes), "row_key bigint, code bigint, phrase binary, first bigint, size int")
            .join(known, ["code", "size", "phrase"])
            .groupBy("row_key").agg(F.collect_list(F.struct("first", "size", "items")).alias("hits")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """Report the benchmark passages of every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row for each row of
    ``docs``: doc_id, n_words, n_hit (words inside any benchmark window),
    n_items and items_sha256 (the items found), contaminated, and hit_spans
    (byte spans of the hit words in the UTF-8 text). Null and empty texts
    have no words and are clean; an empty benchmark leaves all clean;
    repeated rows are reported once each.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known, sent = _sent(benchmark, max_broadcast)
    if sent is not None:
        return texts.mapInArrow(_scan(sent, filtering=False), _REPORT)
    # Repeated rows share a key and a text, so they share their hits as well.
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    return (texts.join(_joined_hits(texts.select("row_key", "text"), known), "row_key", "left").select("doc_id", "text", "hits")
            .mapInArrow(_report_joined, _REPORT))


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns.

    Null and empty texts are clean and stay.
    """
    known, sent = _sent(benchmark, max_broadcast)
    if sent is not None:
        return docs.mapInArrow(_scan(sent, filtering=True), docs.schema)
    # Ids may be missing or shared, so each row is judged by its own text.
    key = F.xxhash64(docs["doc_id"], docs["text"])
    bad = _joined_hits(docs.select(key.alias("row_key"), F.col("text").cast("string").alias("text")), known).select("row_key")
    return docs.join(bad, key == bad["row_key"], "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report every document's overlap with the benchmark table."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
