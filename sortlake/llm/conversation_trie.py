"""A prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Turns are compared by 128-bit
ids, so no task compares texts, and equal conversations become one sequence
with a count before anything else happens.

The trie is built as a burst trie:

1. At first all sequences lie in one container under the root.
2. A container with too many turns for one task bursts. The turns that all its
   sequences share become a chain of nodes, and the next turn's id says which
   new container a sequence goes to. This is repeated until no container is
   too large. A container of one sequence never bursts.
3. The remaining containers are dealt over all tasks, which sort the sequences
   of each and sweep over them once to get its nodes.
4. Nodes above burst containers add up what the containers below them report,
   from the lowest upwards. There are at most as many burst containers as
   full ones would fit into the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortlake.llm.storage import stored

#: A container with more turns than this bursts. A task needs about 500 bytes for each turn of one container.
CONTAINER_TURNS = 100_000
_NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, sequence binary, container binary, is_top boolean")
_KINDS = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
_NODE_KINDS = {c.split()[0]: _KINDS[c.split()[1]] for c in _NODE.split(", ")}


def turn_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, ids, words, sequence`` for each conversation: its turns' ids and word counts, and an id of them all.

    ``conversations`` (``conv_id``) also names those without turns. A task
    holds about 60 bytes for each turn of a conversation, but no text.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    # The role's length keeps the border between role and text.
    name = F.unhex(F.md5(F.concat(F.length(text("role")), F.lit(":"), text("role"), text("text"))))
    words = F.regexp_count(text("text"), F.lit(r"[^\x20\x09-\x0D]+"))
    by_id = (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                          name.alias("id"), words.alias("words"))
             .unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct(), allowMissingColumns=True)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("turn", "id", "words")))).alias("turns")))
    return by_id.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words"),
                        F.unhex(F.md5(F.array_join(F.transform("turns.id", F.hex), ""))).alias("sequence"))


def _shared_length(a: Column, b: Column) -> Column:
    """How many first elements two different arrays have in common."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1


class _Container:
    """The nodes of one container, parents first. Its sequences come in order."""

    def __init__(self, name: bytes, start: int, parent: bytes | None):
        self.name, self.start, self.parent = name, start, parent
        self.up: list[int] = []
        self.depth: list[int] = []
        self.words: list[int] = []
        self.convs: list[int] = []
        self.least: list[int | None] = []
        self.ends: list[bytes | None] = []
        self.path: list[int] = []
        self.ids: list[bytes] = []

    def add(self, ids: list[bytes], words: list[int], convs: int, least: int | None, sequence: bytes) -> None:
        shared = self.start
        while self.path and shared < min(len(ids), len(self.ids)) and ids[shared] == self.ids[shared]:
            shared += 1
        kept = shared - self.start + 1 if self.path else 0
        del self.path[kept:]
        for depth in range(self.start + kept, len(ids) + 1):
            self.up.append(self.path[-1] if self.path else -1)
            self.path.append(len(self.depth))
            self.depth.append(depth)
            self.words.append(words[depth - 1] if depth else 0)
            self.convs.append(0)
            self.least.append(None)
            self.ends.append(None)
        end = self.path[-1]
        self.convs[end], self.least[end], self.ends[end] = convs, least, sequence
        self.ids = ids

    def nodes(self) -> list[tuple]:
        n = len(self.depth)
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for i in range(n - 1, -1, -1):
            leaves[i] = leaves[i] or 1
            saved[i] += (self.convs[i] - 1) * self.words[i]
            if (up := self.up[i]) >= 0:
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
                self.convs[up] += self.convs[i]
                self.least[up] = min((x for x in (self.least[up], self.least[i]) if x is not None), default=None)
        return [(self.least[i], self.depth[i], self.least[self.up[i]] if i else None, self.convs[i], children[i], leaves[i],
                 saved[i], self.ends[i], self.name, not i) for i in range(n)]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers of the sorted sequences."""

    def batch_of(nodes: list[tuple]) -> pa.RecordBatch:
        columns = zip(*nodes, strict=True) if nodes else [[] for _ in _NODE_KINDS]
        return pa.record_batch({k: pa.array(v, t) for (k, t), v in zip(_NODE_KINDS.items(), columns, strict=True)})

    container = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("container", "start", "parent", "ids", "words", "convs", "least", "sequence")]
        for name, start, parent, *sequence in zip(*columns, strict=True):
            if container is None or container.name != name:
                if container is not None:
                    yield batch_of(container.nodes())
                container = _Container(name, start, parent)
            container.add(*sequence)
    if container is not None:
        yield batch_of(container.nodes())


def _burst(members: DataFrame, limit: int) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Burst the containers that are too large.

    Returns the burst containers, the members of all others, and those of the
    new containers; or None if no container is too large.
    """
    sizes = members.groupBy("container").agg(F.count("*").alias("members"), F.sum(F.size("ids") - F.col("start") + 1).alias("turns"))
    large = stored(sizes.where((F.col("members") > 1) & (F.col("turns") > limit)).select("container"), "large-containers")
    if large.isEmpty():
        return None
    inside = members.join(large, "container", "left_semi")
    burst = stored(inside.groupBy("container", "start", "parent")
                   .agg(F.min(F.struct("ids", "words")).alias("low"), F.max("ids").alias("high"), F.sum("convs").alias("n_convs"),
                        F.min("least").alias("conv_id"), F.min(F.when(F.size("ids") == F.col("start"), F.col("sequence"))).alias("short"))
                   .withColumn("branch", F.when(F.col("short").isNotNull(), F.col("start"))
                               .otherwise(_shared_length(F.col("low.ids"), F.col("high"))).cast("int"))
                   .select("container", "start", "parent", "n_convs", "conv_id", "branch",
                           F.slice("low.words", F.lit(1), F.col("branch")).alias("words")), "burst-containers")
    below = inside.drop("start", "parent").join(burst.select("container", "branch"), "container")
    ended = below.where(F.size("ids") == F.col("branch")).select("container", F.col("sequence").alias("ended"))
    burst = stored(burst.join(ended, "container", "left"), "burst-containers")
    following = F.unhex(F.md5(F.concat("container", F.element_at("ids", F.col("branch") + 1))))
    moved = (below.where(F.size("ids") > F.col("branch"))
             .select(following.alias("container"), (F.col("branch") + 1).alias("start"), F.col("container").alias("parent"),
                     *(c for c in members.columns if c not in ("container", "start", "parent"))))
    return burst, members.join(large, "container", "left_anti"), stored(moved, "containers")


def _chain(burst: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of burst containers. ``tops``: the highest node of each container below them."""
    below = tops.groupBy("parent").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("n_leaves"),
                                       F.sum("saved_tokens").alias("saved"))
    words = F.aggregate(F.slice("words", F.greatest("depth", F.lit(1)), F.size("words")), F.lit(0).cast("bigint"), lambda a, x: a + x)
    at_branch = F.col("depth") == F.col("branch")
    return (burst.withColumnRenamed("parent", "above").join(below, F.col("container") == F.col("parent"))
            .withColumn("depth", F.explode(F.sequence("start", "branch")))
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"),
                    F.when(F.col("depth") > F.col("start"), F.col("conv_id")).alias("parent_conv_id"), "n_convs",
                    F.when(at_branch, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
                    (F.col("saved") + (F.col("n_convs") - 1) * words).alias("saved_tokens"),
                    F.when(at_branch, F.col("ended")).alias("sequence"), "container",
                    (F.col("depth") == F.col("start")).alias("is_top")))


def build_trie(sequences: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie of ``sequences``, a result of :func:`turn_sequences`.

    Returns for each node: conv_id, the smallest id of the conversations that
    begin with it; depth, its number of turns; parent_conv_id, the conv_id of
    the node above it; n_convs; n_children; n_leaves, the nodes without
    children in its subtree; saved_tokens, the words that need not be stored
    or computed again in its subtree; and sequence, the id of the
    conversations that end there, if any. Conversations without turns end at
    the root. Without conversations there are no nodes.
    """
    members = stored(sequences.groupBy("sequence").agg(F.first("ids").alias("ids"), F.first("words").alias("words"),
                                                       F.count("*").alias("convs"), F.min("conv_id").alias("least"))
                     .withColumns({"container": F.lit(b""), "start": F.lit(0), "parent": F.lit(None).cast("binary")}), "sequences")
    levels, small = [], []
    while found := _burst(members, container_turns):
        burst, rest, members = found
        levels.append(burst)
        small.append(rest)
    small.append(members)
    dealt = reduce(DataFrame.unionByName, small).repartition("container").sortWithinPartitions("container", "ids")
    nodes = stored(dealt.mapInArrow(_sweep, _NODE), "swept-nodes")
    if not levels:
        return nodes.drop("container", "is_top")

    parents = reduce(DataFrame.unionByName, (m.select("container", "parent").distinct() for m in small))
    swept_tops = stored(nodes.where("is_top").join(parents, "container"), "tops")
    chains, tops = [], swept_tops
    for burst in reversed(levels):
        chain = stored(_chain(burst, tops), "chains")
        chains.append(chain)
        tops = tops.unionByName(chain.where("is_top").join(burst.select("container", "parent"), "container"))
    above = reduce(DataFrame.unionByName, levels).select(F.col("container").alias("parent"), F.col("conv_id").alias("above"))
    named = tops.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above")).select(*nodes.columns)
    every = reduce(DataFrame.unionByName, chains, nodes)
    return every.where("NOT is_top").unionByName(named).drop("container", "is_top")


def members_in_order(sequences: DataFrame) -> DataFrame:
    """``key, piece``: the ids of the conversations of each sequence, ascending, within one partition."""
    return (sequences.select(F.col("sequence").alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .select("key", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("piece")))
