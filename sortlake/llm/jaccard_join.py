"""Link documents whose sets of word shingles are alike, exactly and without comparing all pairs.

Sets ``a`` and ``b`` with a Jaccard similarity of 0.75 differ in at most
``(|a| + |b|) // 7`` shingles. If the shingles are dealt into segments by hash,
at most so many segments differ, so the sets agree in all others. A set is
indexed by its first few occupied segments, more than can differ. Small sets,
which may differ in a single shingle, are indexed whole and with each one
shingle deleted instead.

How many segments there are is decided for each band of sizes: few, large
segments are rarely equal by chance, but each set of the band must occupy
enough of them. The coarsest choice that all sets of the band allow is taken.

1. Equal sets become one; only different sets are compared.
2. Sets that share too few index entries with any other set are done. Shared
   entries are found in buckets of packed entries. An entry that many sets
   share is reduced to two of them before the shuffle.
3. The rest must also have three quarters of all their shingles in common with
   other sets; long passages that many documents quote end here.
4. Each remaining set is compared with one set of another group that it shares
   most entries with, and similar ones become one group. This is repeated with
   their rarest shingles and other partners. So large groups of near copies
   grow together with one comparison for each set in each round.
5. Sets that are still in different groups and share one of their rarest
   shingles are compared, if their places there leave enough others to share
   and a sketch of 512 bits does not tell that they differ in too many.
   That finds every link that is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sortlake.llm.storage import stored
from sortlake.llm.textarrays import SPACED, find_words, mix, text_blocks, windows

SHINGLE_WORDS = 5
#: Sets up to this size are also indexed with one shingle deleted; from the other size on, by segments.
DELETION_SIZE, SEGMENT_SIZE = 7, 6
#: A band of sizes ends where it is so many times its beginning.
BAND_RATIO = 4
#: Segments of a band as a multiple of its greatest size, from coarse to fine; at last every shingle is a segment.
SEGMENT_SHARES = (2 / 3, 2.0, None)
#: So often sets look for one partner each, before those still apart are compared with all that they may be similar to.
MOST_ROUNDS = 4
#: A round that finds a link for fewer than one in so many sets is the last.
FEW_LINKS = 50
#: So many of a set's keys before each one tell whether two sets have met before.
KEYS_BEFORE = 6
#: 64-bit words of a set's parity sketch.
SKETCH_WORDS = 8
#: Bytes that are sent of an index entry and of a set's key. Different ones are hardly ever equal in so many.
SENT_BYTES = 5
#: Packed entries in a bucket, and in a task's memory before they are sent.
BUCKET_ENTRIES = 100_000
TASK_ENTRIES = 500_000
#: Up to so many ids of documents are sent to all executors; more are joined.
MAX_BROADCAST_IDS = 1_000_000


def _entries_needed(n: int) -> int:
    """Occupied segments that index a set of n shingles; a third could differ."""
    return 5 * n // 12 + 1


def _least_shared(n: Column) -> Column:
    """Entries that a set of n shingles shares with any similar one, at least."""
    return F.greatest(F.lit(1), F.floor(n / 16))


def _band(n: int) -> int:
    band, end = 0, SEGMENT_SIZE * BAND_RATIO
    while n >= end:
        band, end = band + 1, end * BAND_RATIO
    return band


def _bands(n: int) -> range:
    """The band of a size, and that of its largest similar size."""
    return range(_band(n), _band(4 * n // 3) + 1)


def _segments(shingles: np.ndarray, band: int, level: int) -> np.ndarray:
    """The segment of each shingle; ascending, as the shingles are."""
    share = SEGMENT_SHARES[level]
    high = shingles >> np.uint64(32)
    if share is None:
        return high
    return high * np.uint64(int(share * SEGMENT_SIZE * BAND_RATIO ** (band + 1))) >> np.uint64(32)


def _level_needed(shingles: np.ndarray, band: int) -> int:
    """The coarsest segments of which the set occupies enough."""
    for level in range(len(SEGMENT_SHARES) - 1):
        if np.count_nonzero(np.diff(_segments(shingles, band, level))) + 1 >= _entries_needed(len(shingles)):
            return level
    return len(SEGMENT_SHARES) - 1


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's shingles; a text of fewer words is one shingle."""
    for block in text_blocks(column):
        words = find_words(block, SPACED)
        code, first = windows(words, SHINGLE_WORDS)
        rows = np.arange(len(block.offsets))
        border, word_border = np.searchsorted(words.row[first], rows), np.searchsorted(words.row, rows)
        for r in rows[:-1]:
            a, b = word_border[r], word_border[r + 1]
            if 0 < b - a < SHINGLE_WORDS:
                short = words._replace(row=words.row[a:b], code=words.code[a:b])
                yield windows(short, b - a)[0]
            else:
                yield np.unique(code[border[r] : border[r + 1]])


def _set_key(shingles: np.ndarray) -> np.int64:
    """A hash of the whole set; equal sets have the same."""
    return mix(np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, levels = [], [], []
        for s in shingle_sets(batch.column("text")):
            keys.append(_set_key(s))
            sizes.append(len(s))
            levels.append([(b, _level_needed(s, b)) for b in _bands(len(s))] if len(s) >= SEGMENT_SIZE else [])
        kind = pa.list_(pa.struct([("band", pa.int32()), ("level", pa.int32())]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "set": pa.array(keys, pa.int64()),
                               "n": pa.array(sizes, pa.int64()),
                               "levels": pa.array([[{"band": b, "level": v} for b, v in x] for x in levels], kind)})


def index_entries(shingles: np.ndarray, levels: dict[int, int]) -> np.ndarray:
    """The index entries of a set. ``levels``: the segments chosen for each band."""
    n, out = len(shingles), []
    mixed = mix(shingles)
    if 3 <= n <= DELETION_SIZE:
        whole = mixed.sum(dtype=np.uint64)
        out.append(mix(np.append(whole - mixed, whole)))
    if n >= SEGMENT_SIZE:
        for band in _bands(n):
            segment = _segments(shingles, band, levels[band])
            start = np.concatenate(([0], np.flatnonzero(np.diff(segment)) + 1))
            count = _entries_needed(n)
            total = np.add.reduceat(mixed, start)[:count]
            out.append(mix(total + mix(segment[start[:count]] + np.uint64(band + 1))))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _low_bytes(numbers: np.ndarray) -> np.ndarray:
    """The bytes that are sent of each number, as rows."""
    return numbers.view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]


def _numbers(low_bytes: np.ndarray) -> np.ndarray:
    """The numbers that have these low bytes, and zeros above them."""
    out = np.zeros((len(low_bytes), 8), np.uint8)
    out[:, :SENT_BYTES] = low_bytes
    return out.view(np.int64)[:, 0]


def _packed(entries: np.ndarray, sets: np.ndarray, buckets: int, salt: int) -> pa.RecordBatch:
    """One row for each bucket. Of an entry's sets two are enough to show that it is shared; the others are sent
    apart, in buckets below zero, as already known to share an entry."""
    above = np.uint64(8 * SENT_BYTES)
    bucket = (entries >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    entries = bucket << above | entries & (np.uint64(1) << above) - np.uint64(1)
    order = np.lexsort((sets, entries))
    entries, sets = entries[order], sets[order]
    new = np.ones(len(entries), bool)
    new[1:] = (entries[1:] != entries[:-1]) | (sets[1:] != sets[:-1])
    entries, sets = entries[new], sets[new]
    more = np.zeros(len(entries), bool)
    more[2:] = entries[2:] == entries[:-2]
    known, entries, sets = sets[more], entries[~more], sets[~more]
    border = np.searchsorted(entries >> above, np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(border))
    planes = [_low_bytes(entries[border[b] : border[b + 1]]).T.tobytes() for b in used]
    owners = [_low_bytes(sets[border[b] : border[b + 1]]).tobytes() for b in used]
    rows = [*used.tolist()]
    if len(known):
        rows, planes, owners = [*rows, -1 - salt % buckets], [*planes, b""], [*owners, _low_bytes(known).tobytes()]
    return pa.record_batch({"bucket": pa.array(rows, pa.int32()), "entries": pa.array(planes, pa.binary()),
                            "sets": pa.array(owners, pa.binary())})


def _pack(entries_of: Callable[[np.ndarray], np.ndarray], buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, sets, size, salt = [], [], 0, 0
        for batch in batches:
            for s in shingle_sets(batch.column("text")):
                own = entries_of(s)
                key = _set_key(s)
                salt ^= int(key) & 0xFFFFFFF
                entries.append(own)
                sets.append(np.full(len(own), key))
                size += len(own)
                if size >= TASK_ENTRIES:
                    yield _packed(np.concatenate(entries), np.concatenate(sets), buckets, salt)
                    entries, sets, size = [], [], 0
        if size:
            yield _packed(np.concatenate(entries), np.concatenate(sets), buckets, salt)

    return pack


def _count_shared(bucket: pa.Table) -> pa.Table:
    """How many shared entries of the bucket each set has."""
    entries = [_numbers(np.frombuffer(x, np.uint8).reshape(SENT_BYTES, -1).T) for x in bucket.column("entries").to_pylist() if x]
    sets = np.concatenate([_numbers(np.frombuffer(x, np.uint8).reshape(-1, SENT_BYTES)) for x in bucket.column("sets").to_pylist()])
    if entries:
        entry = np.concatenate(entries)
        order = np.lexsort((sets, entry))
        entry, sets = entry[order], sets[order]
        same, other = entry[1:] == entry[:-1], sets[1:] != sets[:-1]
        new = np.concatenate(([True], ~same | other))
        entry, sets = entry[new], sets[new]
        same = entry[1:] == entry[:-1]
        sets = sets[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
    owner, count = np.unique(sets, return_counts=True)
    return pa.table({"low": owner, "shared": count.astype(np.int64)})


def _with_shared_entries(sets: DataFrame, docs: DataFrame, entries_of: Callable, total: int) -> DataFrame:
    """Those of ``sets`` that share any entry with another set of ``docs``, and how many, as ``shared``.

    Sets whose keys have the same low bytes get the sum of both, so the number can be too high, but not too low.
    """
    buckets = total // BUCKET_ENTRIES + 1
    counts = (docs.select("text").mapInArrow(_pack(entries_of, buckets), "bucket int, entries binary, sets binary")
              .groupBy("bucket").applyInArrow(_count_shared, "low bigint, shared bigint")
              .groupBy("low").agg(F.sum("shared").alias("shared")))
    return sets.withColumn("low", F.col("set").bitwiseAND(F.lit((1 << 8 * SENT_BYTES) - 1))).join(counts, "low").drop("low")


def _texts_of(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """One document for each of ``sets`` (``set, rep``)."""
    wanted = sets.select(F.col("rep").alias("doc_id"), "set")
    if wanted.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, "doc_id")


def _parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of 512 classes of shingles: whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    kind = mix(shingles) >> np.uint64(55)
    odd = np.bincount(kind.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


#: Whether the sketches of sets ``a`` and ``b`` leave room for a similarity of 0.75.
_MAY_BE_SIMILAR = f"7 * ({' + '.join(f'bit_count(parity_a[{i}] ^ parity_b[{i}])' for i in range(SKETCH_WORDS))}) <= n_a + n_b"


def _expand(levels: dict[int, int]):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("set").to_pylist()
            rows = [(k, s) for k, s in zip(wanted, shingle_sets(batch.column("text")), strict=True) if _set_key(s) == k]
            kind = pa.list_(pa.int64())
            yield pa.record_batch({"set": pa.array([k for k, _ in rows], pa.int64()),
                                   "shingles": pa.array([s.view(np.int64) for _, s in rows], kind),
                                   "entries": pa.array([index_entries(s, levels).view(np.int64) for _, s in rows], kind),
                                   "parity": pa.array([_parity(s) for _, s in rows], kind)})

    return expand


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets have a similarity of 0.75 or more.

    Sketches refuse most of the others first, so only the shingles of sets that are left in a pair are moved.
    """
    sketch = lambda s: sets.select(F.col("set").alias(s), F.size("shingles").alias(f"n_{s}"), F.col("parity").alias(f"parity_{s}"))
    near = stored(pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(_MAY_BE_SIMILAR).select("a", "b"), "near-pairs")
    few = near.count() <= MAX_BROADCAST_IDS

    def side(name: str) -> DataFrame:
        used = near.select(F.col(name).alias("set")).distinct()
        return (sets.join(F.broadcast(used) if few else used, "set", "left_semi")
                .select(F.col("set").alias(name), F.col("shingles").alias(f"{name}_shingles")))

    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (near.join(side("a"), "a").join(side("b"), "b").withColumn("common", common)
            .where(100 * F.col("common") >= 75 * (F.size("a_shingles") + F.size("b_shingles") - F.col("common")))
            .select("a", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of the edges ``a, b``; the component is its smallest node.

    In each round every node takes the least label around it, and then the
    label of that label, so long chains shrink by half.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("m")))
        lower = (labels.join(around, labels["node"] == around["a"])
                 .select("node", F.least("component", "m").alias("next"), F.col("component").alias("old")))
        up = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stored(lower.join(up, "next").select("node", F.least("next", "further").alias("component"), "old"), "labels")
        labels = moved.select("node", "component")
        if not moved.where("component != old").limit(1).count():
            return labels


def _sent_if_few(df: DataFrame, counted: DataFrame) -> DataFrame:
    """``df``, sent to all executors when joined, if the stored table ``counted``, which has as many rows, is small."""
    return F.broadcast(df) if counted.count() <= MAX_BROADCAST_IDS else df


def _link_partners(keyed: DataFrame, key: Column, sets: DataFrame, groups: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Compare each set with one set of another group; returns the links found, and the groups that they join.

    ``key`` is what sets may share, made from the columns of ``keyed`` (``set`` and others). Each key proposes one set
    of each of two groups, and a set takes the one that most of its keys
    propose. So there is one comparison for each set, however many sets are
    alike. The first turn proposes any groups, and the others the largest, which
    joins the parts of a large one, with other sets in each turn.
    ``groups``: ``set, component, size``; those returned have no size.
    """
    known = keyed.join(_sent_if_few(groups, groups), "set").select(key.alias("key"), "set", "component", "size")
    mixed = lambda c: F.xxhash64(c, F.lit(turn))
    order = F.struct((F.col("size") if turn else mixed("component")).alias("first"), "component", mixed("set").alias("any"), "set")
    ends = known.groupBy("key").agg(F.max(order).alias("low"), F.min(order).alias("high")).where("low.component != high.component")
    if turn:
        ends = (known.join(ends.select("key", "low"), "key").where("component != low.component")
                .groupBy("key").agg(F.first("low").alias("low"), F.max(order).alias("high")))
    other = F.when(F.col("component") != F.col("low.component"), F.col("low.set")).otherwise(F.col("high.set"))
    # All that is proposed to a set meets at once, for both the counts and the choice.
    partners = (known.join(ends, "key").select(F.col("set").alias("b"), other.alias("a")).repartition("b")
                .groupBy("b", "a").agg(F.count("*").alias("shared"))
                .groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b"))
    links = stored(_similar(partners, sets), "links")
    # Each group joins the largest one that it is linked to, if that is larger than itself.
    side = lambda name: groups.select(F.col("set").alias(name), F.struct("size", "component").alias(f"group_{name}"))
    linked = links.join(side("a"), "a").join(side("b"), "b").select("group_a", "group_b")
    larger = (linked.select(F.least("group_a", "group_b").alias("group"), F.greatest("group_a", "group_b").alias("to")).where("group < to")
              .groupBy(F.col("group.component").alias("component")).agg(F.max("to").alias("to")))
    moved = groups.join(larger, "component", "left").select("set", F.coalesce("to.component", "component").alias("component"))
    return links, stored(moved, "groups")


def _meetings(known: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets in different groups that share a key and may be similar.

    ``known`` has one row for each key of a set. Sets that also share a key just
    before this one have met there already, so most pairs come once only.
    """
    side = lambda s: known.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("set", "n", "left", "component", "parity", "before")))
    return (side("a").join(side("b"), "key")
            .where("set_a < set_b AND component_a != component_b AND 7 * least(left_a, left_b) >= 3 * (n_a + n_b) "
                   f"AND {_MAY_BE_SIMILAR} AND NOT arrays_overlap(before_a, before_b)")
            .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")))


def _find_links(docs: DataFrame, sizes: DataFrame, levels: dict[int, int]) -> DataFrame:
    """Pairs ``a, b`` of different sets in one group, enough to join all similar ones. ``sizes``: ``set, n, rep``."""
    total = sizes.agg(F.sum("n")).collect()[0][0] or 0
    indexed = _with_shared_entries(sizes, docs, lambda s: index_entries(s, levels), total // 2)
    some = stored(indexed.where(F.col("shared") >= _least_shared(F.col("n"))).drop("shared"), "candidates")
    total = some.agg(F.sum("n")).collect()[0][0] or 0
    whole = _with_shared_entries(some, _texts_of(docs, some), lambda s: s, total)
    some = stored(whole.where("4 * shared >= 3 * n").drop("shared"), "candidates")

    sets = stored(_texts_of(docs, some).select("set", "text").mapInArrow(
        _expand(levels), "set bigint, shingles array<bigint>, entries array<bigint>, parity array<bigint>"), "sets")
    if sets.count() > some.count():  # rows with the same id and text
        sets = stored(sets.dropDuplicates(["set"]), "sets")
    groups = stored(sets.select("set", F.col("set").alias("component"), F.lit(1).cast("bigint").alias("size")), "groups")
    links, groups = _link_partners(sets.select("set", "entries"), F.explode("entries"), sets, groups, 0)
    found = [links]

    # Sets meet their groups while they are one row each.
    in_group = sets.select("set", "shingles").join(_sent_if_few(groups, groups), "set").select("component", F.explode("shingles").alias("key"))
    placed = sets.select("set", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    mixed = (in_group.groupBy("key").agg(F.count("*").alias("sets"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("low < high").select("key", "sets"))
    by_set = Window.partitionBy("set")
    # Three quarters of a set's shingles are also in a similar set, so the two share one of their rarest.
    # From the first shingle that two similar sets share, in this order, both have all that they share still ahead.
    rarest = stored(placed.join(mixed, "key")
                    .withColumn("place", F.row_number().over(by_set.orderBy("sets", "key")))
                    .withColumn("left", F.count("*").over(by_set) - F.col("place") + 1)
                    .withColumn("before", F.collect_list("key").over(by_set.orderBy("sets", "key").rowsBetween(-KEYS_BEFORE, -1)))
                    .where("4 * left >= 3 * n"), "rarest-shingles")
    for turn in range(1, MOST_ROUNDS + 1):
        sized = stored(groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component"), "groups")
        links, groups = _link_partners(rarest.select("set", "key"), F.col("key"), sets, sized, turn)
        found.append(links)
        if links.count() * FEW_LINKS <= groups.count():
            break
    joined = connected(reduce(DataFrame.union, found))
    groups = stored(sets.join(joined, F.col("set") == F.col("node"), "left")
                    .select("set", F.coalesce("component", "set").alias("component")), "groups")

    grouped = rarest.join(groups, "set")
    apart = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    known = stored(grouped.join(apart, "key").join(sets.select("set", "parity"), "set"), "keys-apart")
    pairs = _meetings(known).distinct()
    in_groups = groups.where("component != set").select(F.col("component").alias("a"), F.col("set").alias("b"))
    return in_groups.union(_similar(pairs, sets))


def link_similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    Words are parted by white space and A-Z count as a-z. Texts without words
    have no shingles and link with nothing. ``component_id`` is the smallest
    id that links lead to. The result is groups, not all links: texts already
    in one group are not compared with each other. Rows with the same id are one document that has
    the links of all its texts; rows without an id get no component.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = stored(texts.mapInArrow(
        _measure, "doc_id bigint, set bigint, n bigint, levels array<struct<band: int, level: int>>"), "measured")
    levels = {r["band"]: r["level"] for r in measured.select(F.explode("levels").alias("x"))
              .groupBy("x.band").agg(F.max("x.level").alias("level")).collect()}
    known = measured.where("n > 0 AND doc_id IS NOT NULL")
    sizes = stored(known.groupBy("set").agg(F.first("n").alias("n"), F.min("doc_id").alias("rep")), "sizes")
    links = _find_links(texts.where("doc_id IS NOT NULL"), sizes, levels)
    versions = known.groupBy("doc_id").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a < b")
    same_id = known.join(versions.select("doc_id", "a"), "doc_id").where("set > a").select("a", F.col("set").alias("b"))
    groups = connected(links.union(same_id))

    low = (sizes.join(groups, sizes["set"] == groups["node"], "left")
           .select("set", F.coalesce("component", "set").alias("component"), "rep"))
    lowest = low.groupBy("component").agg(F.min("rep").alias("component_id"))
    by_set = low.join(lowest, "component").select("set", "component_id")
    return (measured.join(by_set, (measured["set"] == by_set["set"]) & (measured["n"] > 0), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near copies that each document is in."""
    return link_similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The row with the smallest id of each group of similar documents, with all columns of ``docs``.

    Repeated rows with that id are one document and leave one row; rows
    without an id stay.
    """
    first = (link_similar_documents(docs).where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct())
    return (docs.join(first, docs["doc_id"] == first["first_id"], "left_semi").dropDuplicates(["doc_id"])
            .union(docs.where("doc_id IS NULL")))
