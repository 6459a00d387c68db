"""Score texts for toxicity with a subsequence kernel over words.

Two words are alike if they share many subsequences of three letters, of
which wide ones count less. So ``idiot`` stays close to ``id-iot``,
``idxiot`` and ``i d i o t``. A support vector machine with this kernel is
trained on the words of labelled texts: a toxic text has some insulting word
and many harmless ones, so training goes back and forth between the machine
and the choice of the most suspicious words of each toxic text.

The kernel is approximated from a few hundred landmark words (the Nyström
method). Since each landmark is a known sum of subsequences, the trained
machine folds into one table with a weight for each subsequence, and scoring
a text is a matter of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.llm.language_id import in_fold
from sortlake.llm.textarrays import Block, text_blocks

#: At most so many labelled texts of each class, and distinct harmless words of them, are learned from.
MAX_TEXTS_PER_CLASS = 1000
MAX_HARMLESS_WORDS = 20_000
LANDMARKS = 256
#: Places of the second and third letter after the first, and what each gap costs.
PLACES = [(a, b) for b in range(2, 5) for a in range(1, b)]
DECAY = 0.6
SUSPECTS = 3
#: One labelled text in so many is kept from training, to choose the cut between the classes.
HELD_BACK = 4
#: What the most and the second most suspicious word add to a text's suspicion, and how steeply the score follows it.
TOP_SHARES = (0.7, 0.3)
SLOPE = 8.0

_LETTERS, _BORDER, _SKIP, _SPACE = 32, 31, 255, 254


def _symbols() -> np.ndarray:
    """A number below 31 for each letter; digits stand for the letters they look like, other signs are skipped."""
    table = np.full(256, _SKIP, np.uint8)
    table[97:123] = table[65:91] = np.arange(26)
    for digit, letter in zip("013457", "oieast", strict=True):
        table[ord(digit)] = ord(letter) - 97
    table[0x80:0xC0] = 26 + np.arange(64) % 5
    table[np.frombuffer(b" \t\n\v\f\r", np.uint8)] = _SPACE
    return table


_SYMBOLS = _symbols()


class Words(NamedTuple):
    """Symbols of all words, each word after a border sign; where words begin, and the text each is in."""

    symbols: np.ndarray
    start: np.ndarray
    row: np.ndarray


def split_words(block: Block) -> Words:
    """The words of some texts. Neighbouring single letters count as one word."""
    symbols = _SYMBOLS[block.data]
    kept = np.flatnonzero(symbols != _SKIP)
    # Every text begins with a space of its own.
    at = np.searchsorted(kept, block.offsets[:-1])
    symbols = np.insert(symbols[kept], at, _SPACE)
    row = np.insert(np.searchsorted(block.offsets, kept, side="right") - 1, at, np.arange(len(at)))
    space = symbols == _SPACE
    begins = np.flatnonzero(~space & np.concatenate(([False], space[:-1])))
    sizes = np.diff(np.concatenate((begins, [len(symbols)]))) - np.add.reduceat(space, begins) if len(begins) else begins
    single = sizes == 1
    follows = np.concatenate(([False], single[1:] & single[:-1] & (row[begins][1:] == row[begins][:-1])))[: len(begins)]
    keep = ~space
    borders = begins[~follows] - 1
    keep[borders] = True
    symbols[borders] = _BORDER
    return Words(symbols[keep].astype(np.intp), np.searchsorted(np.flatnonzero(keep), borders), row[borders])


def _lengths(words: Words) -> np.ndarray:
    return np.diff(np.concatenate((words.start, [len(words.symbols)])))


def _norms(lengths: np.ndarray) -> np.ndarray:
    """A word's likeness to itself, if no subsequence comes twice; likeness is divided by its root."""
    return np.sqrt(sum(np.maximum(lengths - b, 0) * DECAY ** (2 * (b - 2)) for _, b in PLACES) + 1e-9)


def _subsequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each choice of places: the word and the number of each subsequence, and its weight."""
    x = words.symbols
    number = np.repeat(np.arange(len(words.start)), _lengths(words))
    for a, b in PLACES:
        n = len(x) - b
        if n > 0:
            own = number[:n] == number[b:]
            code = (x[:n] * _LETTERS + x[a : a + n]) * _LETTERS + x[b:]
            yield number[:n][own], code[own], DECAY ** (b - 2)


class Machine(NamedTuple):
    """A weight for each subsequence, a word's threshold, and the suspicion at which a text counts as toxic."""

    weights: np.ndarray
    threshold: float
    middle: float = 0.0

    def of_words(self, words: Words) -> np.ndarray:
        total = np.zeros(len(words.start))
        for word, code, weight in _subsequences(words):
            total += np.bincount(word, self.weights[code], len(total)) * weight
        return total / _norms(_lengths(words)) - self.threshold

    def suspicion(self, block: Block) -> np.ndarray:
        """Of each text, from its two most suspicious words; -1 without words."""
        words = split_words(block)
        value = np.clip(self.of_words(words), -1, 1)
        order = np.lexsort((-value, words.row))
        place = np.arange(len(order)) - np.searchsorted(words.row, words.row[order])
        out = np.full(len(block.offsets) - 1, -1.0)
        for k, share in enumerate(TOP_SHARES):
            own = order[place == k]
            out[words.row[own]] += share * (value[own] + 1)
        return out

    def of_texts(self, block: Block) -> np.ndarray:
        """Between 0 and 1 for each text."""
        return 1 / (1 + np.exp(-SLOPE * (self.suspicion(block) - self.middle)))


def _pick(words: Words, which: np.ndarray) -> Words:
    """Some of the words, in the given order."""
    size = _lengths(words)[which]
    end = np.cumsum(size)
    at = np.repeat(words.start[which] - (end - size), size) + np.arange(end[-1] if len(end) else 0)
    return Words(words.symbols[at], end - size, words.row[which])


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different word, and for all words the number of their kind."""
    place = np.arange(len(words.symbols)) - np.repeat(words.start, _lengths(words))
    rng = np.random.default_rng(5)
    code = rng.integers(1, 1 << 62, (64, _LETTERS), dtype=np.uint64)[place % 64, words.symbols] * (place + 1).astype(np.uint64)
    _, first, kind = np.unique(np.add.reduceat(code, words.start), return_index=True, return_inverse=True)
    return first, kind


class _Landmarks:
    """Landmark words, and the features that the Nyström method makes of likeness to them."""

    def __init__(self, words: Words):
        table = np.zeros((_LETTERS**3, len(words.start)), np.float32)
        norms = _norms(_lengths(words))
        for word, code, weight in _subsequences(words):
            np.add.at(table, (code, word), (weight / norms[word]).astype(np.float32))
        self.table = table
        likeness = table.T.astype(np.float64) @ table
        value, vector = np.linalg.eigh(likeness)
        good = value > 1e-6 * value[-1]
        self.root = vector[:, good] / np.sqrt(value[good])

    def features(self, words: Words) -> np.ndarray:
        out = []
        for i in range(0, len(words.start), 2000):
            part = _pick(words, np.arange(i, min(i + 2000, len(words.start))))
            likeness = np.zeros((len(part.start), self.table.shape[1]), np.float32)
            for word, code, weight in _subsequences(part):
                own, first = np.unique(word, return_index=True)
                if len(own):
                    likeness[own] += np.add.reduceat(self.table[code], first) * np.float32(weight)
            out.append((likeness / _norms(_lengths(part))[:, None]) @ self.root)
        return np.concatenate(out).astype(np.float32)


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 300.0) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], 1)
    w = np.zeros(x.shape[1])
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-3
    for _ in range(12):
        active = y * (x @ w) < 1
        a, c = x[active], (cost * weight[active])[:, None]
        new = np.linalg.solve(keep + a.T @ (a * c), a.T @ (c[:, 0] * y[active]))
        if np.allclose(new, w, atol=1e-4):
            break
        w = new
    return w[:-1], -w[-1]


def _best_cut(value: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The cut with the least weight of wrongly placed texts; of several, the middle of the widest gap."""
    order = np.argsort(value)
    value, toxic, weight = value[order], toxic[order], weight[order]
    wrong = np.cumsum(weight * np.where(toxic, 1, -1))[:-1]
    gap = np.diff(value)
    wrong = np.where(gap > 0, wrong, np.inf)
    if not np.isfinite(wrong).any():
        return float(value[-1])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    at = best[gap[best].argmax()]
    return float(value[at] + value[at + 1]) / 2


def fit(texts: list[str], toxic: list[bool], toxic_share: float = 0.1, rounds: int = 5) -> Machine | None:
    """Train on labelled texts; None without texts of both classes that hold words.

    ``toxic_share`` is how common toxic texts are where the scores are used.
    """
    learned = [i for i in range(len(texts)) if i % HELD_BACK]
    blocks = list(text_blocks(pa.array([texts[i] for i in learned], pa.string()), 1 << 40))
    if not blocks:
        return None
    words, label = split_words(blocks[0]), np.array([toxic[i] for i in learned], bool)
    if not len(words.start) or len(np.unique(label[words.row])) < 2:
        return None
    first, kind = _distinct(words)
    pairs = np.unique(np.stack([kind, words.row], 1), axis=0)
    in_clean = np.bincount(pairs[~label[pairs[:, 1]], 0], minlength=len(first))
    in_toxic = np.bincount(pairs[label[pairs[:, 1]], 0], minlength=len(first))
    rng = np.random.default_rng(3)
    harmless = np.flatnonzero(in_clean)
    harmless = rng.permutation(harmless)[:MAX_HARMLESS_WORDS]
    suspects = pairs[label[pairs[:, 1]] & (in_clean[pairs[:, 0]] == 0)]
    if not len(suspects):
        return None
    value = in_toxic / (1 + in_toxic.mean())
    landmarks = features = None
    for _ in range(rounds):
        order = suspects[np.lexsort((-value[suspects[:, 0]], suspects[:, 1]))]
        place = np.arange(len(order)) - np.searchsorted(order[:, 1], order[:, 1])
        chosen, times = np.unique(order[place < SUSPECTS, 0], return_counts=True)
        if landmarks is None:
            half = LANDMARKS // 2
            landmarks = _Landmarks(_pick(words, first[np.concatenate(
                [chosen[np.argsort(-times, kind="stable")][:half], harmless[:half]])]))
            features = landmarks.features(_pick(words, first[harmless]))
        x = np.concatenate([features, landmarks.features(_pick(words, first[chosen]))])
        y = np.concatenate([-np.ones(len(harmless)), np.ones(len(chosen))])
        weight = np.concatenate([np.full(len(harmless), 1 / len(harmless)), times / times.sum()])
        w, threshold = _separate(x, y, weight)
        machine = Machine(landmarks.table @ (landmarks.root @ w), threshold)
        value = machine.of_words(_pick(words, first))
    held = text_blocks(pa.array(texts[::HELD_BACK], pa.string()), 1 << 20)
    value, label = np.concatenate([machine.suspicion(b) for b in held]), np.array(toxic, bool)[::HELD_BACK]
    share = max(label.mean(), 1e-3)
    weight = np.where(label, toxic_share / share, (1 - toxic_share) / (1.001 - share))
    return machine._replace(middle=_best_cut(value, label, weight))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS_PER_CLASS) -> Machine | None:
    """Fit a machine to ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    The sample is the ``max_texts`` labelled ids of each class with the
    smallest hash, so reruns agree. None if a class has no text.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    counts = {r["toxic"]: r["count"] for r in known.groupBy(F.col("toxic") == 1).count().toDF("toxic", "count").collect()}
    picked = [known.where(F.col("toxic") == 1 if toxic else F.col("toxic") != 1).select("doc_id", F.lit(toxic).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for toxic in (True, False)]
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(picked[0].union(picked[1]).distinct()), "doc_id").collect())
    rows.sort(key=lambda r: (hash(r["doc_id"]) * 0x9E3779B1 % (1 << 32), r["text"]))
    share = counts.get(True, 0) / max(1, sum(counts.values()))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows], min(max(share, 0.01), 0.99))


def score_toxicity(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``doc_id, score`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    Null and empty texts get the lowest score. Without a machine every score
    is 0. Repeated rows are scored once each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), 1 << 20):
                n = len(block.offsets) - 1
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(block.first_row, n),
                                       "score": sent.value.of_texts(block) if sent.value else np.zeros(n)})

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id bigint, score double"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    return (score_toxicity(docs, train(docs, labels)).withColumn("held_out", in_fold("doc_id", 5, 0))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
