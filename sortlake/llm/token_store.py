"""Token ids of documents in a compact binary store.

The store is a Parquet table with one row for each chunk of whole documents.
A chunk's ids are cut into blocks of fixed size; the bytes of the ids in a
block are transposed, so that all lowest bytes come first, then all second
ones, and so on, and each such plane is compressed with Zstandard. Planes of
high bytes are nearly constant and cost next to nothing. The other columns
index the chunks: their place in the order, their documents and number of
ids, and where each plane begins, so a reader can fetch any chunk alone.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sortlake.llm.storage import new_path
from sortlake.llm.textarrays import Block, text_blocks

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
ID_BYTES = 4
#: So many words' ids, and as many of their parts, are kept by a worker (about 60 MB each).
CACHED_WORDS = 300_000
#: New words that the tokenizer gets as one text.
JOINED_WORDS = 256
#: Signs that often follow a word; and the first byte in UTF-8 of the letters from U+0280 on.
SIGNS, AFTER_LATIN = b"!#$%&*+,-.:;<=>?|", 0xCA
#: In lower case this letter ends with a mark, which goes with the signs after it.
DOTTED_I = "\u0130".encode()

_CHUNK = pa.schema([("shard", pa.int32()), ("chunk", pa.int64()), ("n_documents", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("plane_starts", pa.list_(pa.int64())), ("planes", pa.binary())])
_CHUNK_SQL = ("shard int, chunk bigint, n_documents bigint, n_ids bigint, doc_ids array<bigint>, "
              "lengths array<bigint>, plane_starts array<bigint>, planes binary")


def pack_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """Compress ids plane by plane; also returns where each plane begins."""
    packer = zstandard.ZstdCompressor(level=1)
    planes = [packer.compress(np.ascontiguousarray(plane))
              for i in range(0, len(ids), block_ids)
              for plane in ids[i : i + block_ids].astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T]
    return b"".join(planes), np.cumsum([0, *map(len, planes)])[:-1].tolist()


def unpack_ids(planes: bytes, starts: list[int]) -> np.ndarray:
    """The ids that :func:`pack_ids` was given."""
    unpacker = zstandard.ZstdDecompressor()
    ends = [*starts[1:], len(planes)]
    raw = [np.frombuffer(unpacker.decompress(planes[a:b]), np.uint8) for a, b in zip(starts, ends, strict=True)]
    blocks = [np.stack(raw[i : i + ID_BYTES], 1).reshape(-1).view("<u4") for i in range(0, len(raw), ID_BYTES)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _runs(ids: np.ndarray, starts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ids[starts[n]:starts[n + 1]] for each given n, one after another, and their sizes."""
    size = starts[number + 1] - starts[number]
    before = np.cumsum(size) - size
    return ids[np.repeat(starts[number] - before, size) + np.arange(size.sum())], size


def _starts(size: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(size)))


class Remembered:
    """Gives the ids of keys and remembers those of the first CACHED_WORDS keys, the frequent ones among them."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        #: Key to number; the number leads to the key's ids.
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, keys: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all keys, and how many each key has."""
        known, ids, starts = len(self.numbers), self.ids, self.starts
        number = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        new = [*islice(reversed(self.numbers), len(self.numbers) - known)][::-1]
        if new:
            own, size = self.encode(new)
            ids, starts = np.concatenate([ids, own]), np.concatenate([starts, starts[-1] + np.cumsum(size)])
        if len(self.numbers) <= CACHED_WORDS:
            self.ids, self.starts = ids, starts
        else:
            for key in new:
                del self.numbers[key]
            self.numbers.default_factory = count(known).__next__
        return _runs(ids, starts, number)


def _parts(word: bytes) -> tuple[bytes, bytes]:
    """A word of Latin letters, its capitals A-Z lowered, and the signs after it; any other word is left whole."""
    stem = word.rstrip(SIGNS)
    if stem.isalpha() or stem and max(stem) < AFTER_LATIN and not stem.endswith(DOTTED_I) and stem.decode().isalpha():
        return stem.lower(), word[len(stem):]
    return word, b""


class WordTokens:
    """Encodes texts word by word; each distinct word of a block of texts is looked up once.

    Many words differ in capitals or the signs after them only, so new words
    are put together from the ids of these parts. That equals encoding whole
    texts for tokenizers that fold case, never join characters across white
    space, or letters with other signs, and have an id for the digit 0 that
    stands for nothing else.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        self.zero = tokenizer.encode("0", add_special_tokens=False).ids[0]
        self.part_ids, self.word_ids = Remembered(self._encode_parts), Remembered(self._encode_words)

    def _encode_joined(self, texts: list[str]) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)])

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Parts are encoded many at a time, with a 0 after each; those that hold a 0 themselves, one by one.
        with_zero = np.fromiter((b"0" in p for p in parts), bool, len(parts))
        joined, alone = [p for p in parts if b"0" not in p], [p for p in parts if b"0" in p]
        ids = self._encode_joined([b"".join(p + b" 0 " for p in joined[i : i + JOINED_WORDS]).decode()
                                   for i in range(0, len(joined), JOINED_WORDS)])
        size = np.diff(np.flatnonzero(ids == self.zero), prepend=-1) - 1
        own = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in alone], add_special_tokens=False)]
        ids = np.concatenate([ids[ids != self.zero], np.fromiter(chain.from_iterable(own), np.uint32)])
        starts = _starts(np.concatenate([size, np.array([len(x) for x in own], np.int64)]))
        place = np.empty(len(parts), np.int64)
        place[~with_zero], place[with_zero] = np.arange(len(joined)), len(joined) + np.arange(len(alone))
        return _runs(ids, starts, place)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, size = self.part_ids([*chain.from_iterable(map(_parts, words))])
        return ids, size.reshape(-1, 2).sum(1)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, each with the end id, and how many each text has."""
        offsets, data = np.ascontiguousarray(block.offsets), np.ascontiguousarray(block.data)
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, size = self.word_ids(words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
        ids, starts = np.append(ids, np.uint32(self.end_id)), _starts(np.append(size, 1))
        after = split.offsets.to_numpy()[1:].astype(np.int64)
        out, size = _runs(ids, starts, np.insert(words.indices.to_numpy().astype(np.int64), after, len(words.dictionary)))
        return out, np.diff(_starts(size)[np.append(0, after + np.arange(1, len(after) + 1))])


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str, end_id: int) -> WordTokens:
    """The encoder of this worker; its next tasks use the same."""
    return WordTokens(Tokenizer.from_str(tokenizer), end_id)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode ``docs`` (``doc_id, text``) and write them to ``path`` in ascending order of ``doc_id``.

    Every row becomes one document that ends with ``end_id``; null and empty
    texts are that id alone. Null ids come first, and rows that share an id
    are ordered by their texts. Other columns are ignored. The tokenizer's
    file is read here and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = _word_tokens(sent.value, end_id)
        shard, chunk = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids = [], [], []

        def row() -> pa.RecordBatch:
            planes, starts = pack_ids(np.concatenate(ids))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": chunk, "n_documents": len(doc_ids), "n_ids": sum(lengths), "doc_ids": doc_ids,
                "lengths": lengths, "plane_starts": starts, "planes": planes}], _CHUNK)

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for block in text_blocks(batch.column("text"), 1 << 21):
                own, size = tokens.encode(block)
                ids.append(own)
                lengths += size.tolist()
                doc_ids += names[block.first_row : block.first_row + len(size)]
                if sum(map(len, ids)) >= CHUNK_IDS:
                    yield row()
                    chunk += 1
                    doc_ids, lengths, ids = [], [], []
        if doc_ids:
            yield row()

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .withColumn("tie", F.xxhash64("text"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(encode, _CHUNK_SQL).write.option("compression", "uncompressed").parquet(path))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["planes"], row["plane_starts"])
            end = np.cumsum(row["lengths"])
            start = end - row["lengths"]
            yield pa.record_batch({
                "shard": np.full(len(end), row["shard"], np.int32), "chunk": np.full(len(end), row["chunk"]),
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "within": start, "n_tokens": end - start,
                "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(start, end, strict=True)], np.int64)})


def read_document_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` of every document of a store."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["planes"], row["plane_starts"])
                borders = np.concatenate(([0], np.cumsum(row["lengths"]))).astype(np.int32)
                yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()),
                                       "ids": pa.ListArray.from_arrays(borders, ids.astype(np.int32))})

    return spark.read.schema(_CHUNK_SQL).parquet(path).mapInArrow(decode, "doc_id bigint, ids array<int>")


def token_store_index(spark: SparkSession, path: str) -> DataFrame:
    """``shard, chunk, first_id``: how many ids of the store come before each chunk.

    Only a shard's total passes through the sum over all shards.
    """
    chunks = spark.read.schema(_CHUNK_SQL).parquet(path).select("shard", "chunk", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
              .select("shard", before(Window.orderBy("shard")).alias("shard_start")))
    return (chunks.withColumn("within", before(Window.partitionBy("shard").orderBy("chunk"))).join(shards, "shard")
            .select("shard", "chunk", (F.col("shard_start") + F.col("within")).alias("first_id")))


def summarise_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the store.

    ``start`` counts the ids of all documents before it; the checksum is of
    the ids as little-endian unsigned 32-bit integers.
    """
    documents = spark.read.schema(_CHUNK_SQL).parquet(path).mapInArrow(
        _summarise, "shard int, chunk bigint, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    return (documents.join(token_store_index(spark, path), ["shard", "chunk"])
            .select("doc_id", (F.col("first_id") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def word_tokenizer_file(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write a store of ``docs`` in the shared folder and summarise what it holds."""
    path = new_path(docs.sparkSession, "tokens")
    write_token_store(docs, path, tokenizer_file)
    return summarise_token_store(docs.sparkSession, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, and report place, length and checksum of its ids."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_tokenizer_file())
