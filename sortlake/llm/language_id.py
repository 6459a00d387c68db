"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of 256 bytes; the
greatest response of each filter within a window feeds a softmax over the
languages. A text's probabilities are the mean over all its windows, so
every byte of it counts. The network is trained here, in NumPy, on a bounded
sample of labelled rows.

A filter over raw bytes is a sum of one weight for each (place, byte), so
applying it needs table lookups only; the two-byte parts are looked up at
once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sortlake.llm.textarrays import text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: At most so many labelled rows are learned from, with at most so many windows of each.
MAX_TRAINING_ROWS = 2000
MAX_WINDOWS_PER_ROW = 4
UNDETERMINED = "und"
#: Letters, and a few signs such as ½ that count as word characters.
_LETTER = re.compile(r"[^\W\d_]")

#: Bytes that tell languages apart: small letters and all bytes of longer UTF-8 characters; the rest is one class.
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
CLASSES = 155


def _cut(data: np.ndarray) -> np.ndarray:
    """The classes of a text's bytes as rows of WINDOW; the last row is filled with the class of white space."""
    out = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.int32)
    out[: len(data)] = _CLASS[data]
    return out.reshape(-1, WINDOW)


class ByteNetwork:
    """Filters, their biases and the softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.dense, self.bias]

    def _responses(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The greatest response of each filter in each window, and where it is."""
        peaks, places = [], []
        for width, table in zip(WIDTHS, self.filters, strict=True):
            n = x.shape[1] - width + 1
            response = sum(table[k][x[:, k : k + n]] for k in range(width))
            place = response.argmax(1)
            places.append(place)
            peaks.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(peaks, 1), 0), places

    def _softmax(self, peaks: np.ndarray) -> np.ndarray:
        z = peaks @ self.dense + self.bias
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross entropy; only the place of a filter's peak gets its gradient."""
        rng = np.random.default_rng(11)
        first = [np.zeros_like(p) for p in self.parameters()]
        second = [np.zeros_like(p) for p in self.parameters()]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), batch)
            peaks, places = self._responses(x[pick])
            error = self._softmax(peaks)
            error[np.arange(batch), y[pick]] -= 1
            error /= batch
            back = (error @ self.dense.T) * (peaks > 0)
            slopes = [np.zeros_like(f) for f in self.filters]
            for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(slopes[i][k], (np.take_along_axis(x[pick], place + k, 1), np.arange(FILTERS)), own)
            slopes += [peaks.T @ error, error.sum(0)]
            for p, g, m, v in zip(self.parameters(), slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def pair_up(self) -> None:
        """Join the weights of a filter's first two places, and of the widest one's last two, into tables for byte pairs."""
        def pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray((first[:, None] + second[None]).reshape(-1, FILTERS).T)

        two, three, four = self.filters
        self.tables = (pairs(*two), pairs(*three[:2]), np.ascontiguousarray(three[2].T), pairs(*four[:2]), pairs(*four[2:]))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """The same as in training, by lookups of whole byte pairs, one filter at a time."""
        out = []
        for part in np.array_split(x.astype(np.intp), len(x) // 128 + 1):
            pair = part[:, :-1] * CLASSES + part[:, 1:]
            ahead, third, later = pair[:, :-1].copy(), part[:, 2:].copy(), pair[:, 2:].copy()
            start = pair[:, :-2].copy()
            peaks = np.empty((len(part), FILTERS * len(WIDTHS)), np.float32)
            for f, (two, three, three_end, four, four_end) in enumerate(zip(*self.tables, strict=True)):
                peaks[:, f] = two.take(pair).max(1)
                peaks[:, FILTERS + f] = (three.take(ahead) + three_end.take(third)).max(1)
                peaks[:, 2 * FILTERS + f] = (four.take(start) + four_end.take(later)).max(1)
            out.append(self._softmax(np.maximum(peaks, 0)))
        return np.concatenate(out)


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ByteNetwork | None:
    """Fit a network to a table ``doc_id, text, lang``; None if no row has both a text and a language.

    The sample is ``max_rows`` rows, as evenly from all languages as their
    numbers allow, so that rare languages are learned too. Within a language
    the smallest hashes of the ids are taken, so reruns agree.
    """
    known = labelled.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "lang", "text")
    # Ids are sampled first, so that no task sends texts that are not learned from.
    ids = known.where("doc_id IS NOT NULL").select("doc_id", "lang").distinct().withColumn("hash", F.xxhash64("doc_id"))
    counts = F.broadcast(ids.groupBy("lang").agg(F.count("*").alias("ids")))
    # Hashes are spread evenly, so about twice as many rows as needed are left of a frequent language, and all of a rare one.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    sample = (ids.join(counts, "lang").where((F.col("hash") / 2.0**64 + 0.5) * F.col("ids") <= 2 * max_rows)
              .withColumn("place", place).orderBy("place", "hash", "doc_id", "lang").limit(max_rows).select("doc_id", "lang"))
    rows = sorted(known.join(F.broadcast(sample), ["doc_id", "lang"]).select("lang", "text").collect())
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    x, y = [], []
    for r in rows:
        own = _cut(np.frombuffer(r["text"].encode(), np.uint8))
        own = own[np.linspace(0, len(own) - 1, min(MAX_WINDOWS_PER_ROW, len(own))).astype(int)]
        x.append(own)
        y += [languages.index(r["lang"])] * len(own)
    network = ByteNetwork(languages)
    network.fit(np.concatenate(x), np.array(y))
    network.pair_up()
    return network


def _predict(texts: pa.Array, network: ByteNetwork | None) -> tuple[list[str], list[float]]:
    """The language of each text and its probability."""
    languages, scores = [], []
    for block in text_blocks(texts):
        ends = block.offsets[1:]
        strings = [block.data[a:b].tobytes().decode() for a, b in zip(block.offsets, ends, strict=False)]
        lettered = [i for i, t in enumerate(strings) if network is not None and any(m[0].isalpha() for m in _LETTER.finditer(t))]
        lang, score = [UNDETERMINED] * len(strings), [0.0] * len(strings)
        if lettered:
            cuts = [_cut(block.data[block.offsets[i] : ends[i]]) for i in lettered]
            first = np.cumsum([0, *(len(c) for c in cuts[:-1])])
            mean = np.add.reduceat(network.probabilities(np.concatenate(cuts)).astype(np.float64), first)
            mean /= mean.sum(1, keepdims=True)
            for i, p in zip(lettered, mean, strict=True):
                lang[i], score[i] = network.languages[p.argmax()], min(1.0, float(p.max()))
        languages += lang
        scores += score
    return languages, scores


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    A null text, and one without any letter, is ``und`` with score 0; so is
    every text if there is no network. Repeated rows are answered once each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = _predict(batch.column("text"), sent.value)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(lang, pa.string()),
                                   "score": pa.array(score, pa.float64())})

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double"))


def keep_identified(docs: DataFrame, network: ByteNetwork | None, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose language is found with at least ``min_score``."""
    sent: Broadcast = docs.sparkSession.sparkContext.broadcast(network)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = _predict(batch.column("text"), sent.value)
            yield batch.filter(pa.array([c != UNDETERMINED and s >= min_score for c, s in zip(lang, score, strict=True)],
                                        pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether a row falls into one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train(docs.where(~in_fold("doc_id", 4, 2)))
    return (identify_languages(docs, network).withColumn("held_out", in_fold("doc_id", 4, 2))
            .select("doc_id", "held_out", "lang_pred", "score"))
