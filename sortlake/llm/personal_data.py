"""Find personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers have a form of
their own. They are the *protected entities*. A word that has no such form, a
name or a place, can still reveal one of them to a reader who knows where the
two occur together. How much it reveals is measured over the whole corpus:

* An entity that occurs in few texts holds much information, -log2 p(entity).
* A word reveals their pointwise mutual information of it,
  log2 p(entity, word) / (p(entity) p(word)).
* The difference is what stays hidden: log2 of the texts with the word over
  those with both. At 1 bit, every second text with the word has the entity.

A word is removed if it leaves at most one bit hidden, and generalised to its
kind if at most two. Only words near an entity count, and only those that
occur near it between different neighbours, so that copies of one text do not
make each of its rare words suspicious.

The tables of such words are written before they meet the texts, so Spark
knows their size and sends small ones to all executors instead of shuffling
every word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.llm.storage import stored
from sortlake.llm.textarrays import Block, Words, find_words, folded_bytes, text_blocks

KINDS = ("email", "ip", "card", "phone", "term")
#: Bits that may stay hidden for a word to be removed, and to be generalised.
REMOVE_BITS, GENERALISE_BITS = 1.0, 2.0
#: Words on either side of an entity that are looked at, and the different surroundings that a revealing one needs.
NEAR_WORDS = 8
SURROUNDINGS = 3
#: Terms are runs of digits, letters and anything beyond ASCII.
_TERM_BYTES = folded_bytes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile("[^0-9]+")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` of a text, and the bits that a term leaves hidden."""

    start: int
    kind: int
    end: int
    hidden_bits: float | None = None


def _emails(text: str) -> Iterator[Span]:
    # Going from one @ to the next keeps long runs of letters linear.
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield Span(start, 0, free)
        at = text.find("@", free)


def _is_card(digits: str) -> bool:
    """14 to 19 digits with a valid check digit."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[Span]:
    """The protected entities of a text, by place."""
    found = list(_emails(text))
    found += (Span(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()))
    found += (Span(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(_NO_DIGITS.sub("", m[0])))
    found += (Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGITS.sub("", m[0])) <= 15)
    return sorted(found)


def _value(text: str, span: Span) -> str:
    """An entity without differences in how it is written."""
    own = text[span.start : span.end]
    return f"{KINDS[span.kind]}:{own.lower() if span.kind < 2 else _NO_DIGITS.sub('', own)}"


def _byte_places(text: str, places: list[int]) -> dict[int, int]:
    """The place in UTF-8 of each place in the text."""
    out, done, size = {}, 0, 0
    for p in sorted(set(places)):
        size += len(text[done:p].encode())
        out[p], done = size, p
    return out


def _near_terms(text: str, spans: list[Span], block: Block, words: Words, row: int) -> Iterator[tuple[str, int, int]]:
    """Each entity of a text with each word near it, and a hash of that word's neighbours."""
    low, high = np.searchsorted(words.row, (row, row + 1))
    start, code = words.start[low:high] - block.offsets[row], words.code[low:high]
    places = _byte_places(text, [p for s in spans for p in (s.start, s.end)])
    borders = [np.searchsorted(start, (places[s.start], places[s.end])) for s in spans]
    inside = np.zeros(len(start), bool)
    for a, b in borders:
        inside[a:b] = True
    padded = np.concatenate(([np.uint64(0)], code, [np.uint64(0)]))
    around = padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[2:]
    seen = set()
    for span, (a, b) in zip(spans, borders, strict=True):
        value = _value(text, span)
        for i in (*range(max(0, a - NEAR_WORDS), a), *range(b, min(len(start), b + NEAR_WORDS))):
            if not inside[i] and (value, code[i]) not in seen:
                seen.add((value, code[i]))
                yield value, int(code[i].view(np.int64)), int(around[i].view(np.int64))


def _co_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t, spans) for t in batch.column("text").to_pylist() if t and (spans := entities(t))]
        rows = []
        for block in text_blocks(pa.array([t for t, _ in texts], pa.large_string())):
            words = find_words(block, _TERM_BYTES)
            for row in range(len(block.offsets) - 1):
                rows += _near_terms(*texts[block.first_row + row], block, words, row)
        entity, term, around = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.record_batch({"entity": pa.array(entity, pa.string()), "term": pa.array(term, pa.int64()),
                               "around": pa.array(around, pa.int64())})


def _different_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each text of a block: rows and words."""
    words = find_words(block, _TERM_BYTES)
    order = np.lexsort((words.code, words.row))
    row, code = words.row[order], words.code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new].view(np.int64)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each block have a word."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            term, texts = np.unique(_different_terms(block)[1], return_counts=True)
            yield pa.record_batch({"term": term, "texts": texts.astype(np.int64)})


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each text."""
    for batch in batches:
        keys = batch.column("row_key").to_numpy()
        for block in text_blocks(batch.column("text")):
            row, term = _different_terms(block)
            yield pa.record_batch({"row_key": keys[block.first_row + row], "term": term})


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64(F.col("text").cast("string")).alias("row_key"), F.col("text").cast("string").alias("text"))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """``term, hidden_bits``: the words of ``docs`` (``text``) that reveal an entity, as hashes.

    ``hidden_bits`` is what the entity revealed most keeps hidden.
    """
    near = stored(docs.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(_co_occurrences, "entity string, term bigint, around bigint")
            .groupBy("entity", "term", "around").agg(F.count("*").alias("texts"))
            .groupBy("entity", "term").agg(F.count("*").alias("surroundings"), F.sum("texts").alias("both"))
            .where(F.col("surroundings") >= SURROUNDINGS).groupBy("term").agg(F.max("both").alias("both")), "terms-near-entities")
    counted = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_texts, "term bigint, texts bigint")
               .groupBy("term").agg(F.sum("texts").alias("texts")))
    return stored(counted.join(near, "term").select("term", F.log2(F.col("texts") / F.col("both")).alias("hidden_bits"))
                  .where(F.col("hidden_bits") <= GENERALISE_BITS), "revealing-terms")


def _term_spans(text: str, known: dict[int, float], taken: list[Span]) -> Iterator[Span]:
    """The revealing words of a text outside its entities."""
    data = text.encode()
    covered = np.zeros(len(text) + 1, bool)
    for s in taken:
        covered[s.start : s.end] = True
    for block in text_blocks(pa.array([text], pa.large_string())):
        words = find_words(block, _TERM_BYTES)
        codes = words.code.view(np.int64)
        place = done = 0
        for i in np.flatnonzero(np.isin(codes, list(known))):
            a, b = int(words.start[i]), int(words.end[i])
            place += len(data[done:a].decode())
            end = place + len(data[a:b].decode())
            if not covered[place:end].any():
                yield Span(place, 4, end, known[int(codes[i])])
            place, done = end, b


def _sanitised(text: str, spans: list[Span]) -> str:
    out, done = [], 0
    for s in spans:
        if s.start < done:
            done = max(done, s.end)
            continue
        own = text[s.start : s.end]
        out.append(text[done : s.start])
        if s.kind < 4:
            out.append(f"<{KINDS[s.kind]}>")
        elif s.hidden_bits > REMOVE_BITS:
            out.append("<number>" if own.isdigit() else "<name>" if own[:1].isupper() else "<word>")
        done = s.end
    return "".join([*out, text[done:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hidden_bits", pa.float64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = [], []
        for text, terms in zip(batch.column("text").to_pylist(), batch.column("terms").to_pylist(), strict=True):
            found = entities(text or "")
            if terms:
                found = sorted([*found, *_term_spans(text, {t["term"]: t["hidden_bits"] for t in terms}, found)])
            texts.append(_sanitised(text, found) if found else text)
            spans.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "hidden_bits": s.hidden_bits} for s in found])
        yield pa.record_batch({"row": batch.column("row"), "spans": pa.array(spans, _SPANS), "text": pa.array(texts, pa.string())})


def sanitise(docs: DataFrame) -> DataFrame:
    """Remove personal data: all columns of ``docs`` with a new ``text``, and ``spans``, what was found in the old one.

    Only ``text`` is read. A span has kind, start and end (in characters, end
    exclusive) and, for terms, hidden_bits. A column ``spans`` of ``docs`` is
    replaced. Null texts stay null and have no spans; repeated rows are
    treated alike.
    """
    terms = revealing_terms(docs)
    held = stored(_keyed(docs).mapInArrow(_terms, "row_key bigint, term bigint").join(terms, "term").distinct()
            .groupBy("row_key").agg(F.collect_list(F.struct("term", "hidden_bits")).alias("terms")), "terms-of-texts")
    others = [c for c in docs.columns if c not in ("text", "spans")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row") if others else F.lit(0).alias("row"),
                       F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("text")).join(held, "row_key", "left").select("row", "text", "terms")
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_find, f"row {kind}, spans array<struct<kind: string, start: bigint, end: bigint, hidden_bits: double>>, text string")
    return found.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "spans"), "spans")


def documents_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document: counts, places and a digest of the places."""
    spans = sanitise(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kinds = KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    own = F.filter("spans", lambda s: s["kind"] != "term")
    return spans.select("doc_id", *map(count, kinds), F.sha2(listed(own), 256).alias("base_sha256"), listed("spans").alias("spans"))
