"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target over its size. Laid end to end, these expectations form a
line; one random offset is added, and a document is taken once for each whole
number its stretch crosses. Documents stand on the line by size, so long and
short ones are taken in proportion and the words taken stay within about one
document of the target.

A document's place on the line follows from its rank within its source. The
rank is summed from counts of (source, size) and of slices of those, so no
task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
#: Words to take, as a share of all words, and at most so many times a source's own.
SHARE = 1.5
MOST_COPIES = 2
#: Documents of one source and size are ranked in so many slices.
SLICES = 1024
_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``, the words to take, to a table ``source, source_size`` with one row for each source.

    Sources in code-point order, null
    last, weigh ``weights`` in turn and share ``share`` of all words. No
    target is above ``most_copies`` times the source's size: what exceeds
    that is shared again by weight. Sources reach that bound in the order of
    bound over weight, so running sums in this order tell which do.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("source").isNull(), "source")
    by_bound = every.orderBy(F.col("bound") / F.col("weight"), "number")
    choice = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    return (sizes.withColumn("number", F.row_number().over(order) - 1)
            .withColumn("weight", choice.cast("double"))
            .withColumn("bound", (F.col("source_size") * most_copies).cast("double"))
            .withColumn("budget", F.sum("source_size").over(every) * F.lit(share))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum("bound").over(by_bound.rowsBetween(*_BEFORE)), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(by_bound.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("full", F.col("level") * F.col("weight") >= F.col("bound"))
            .withColumn("common_level", F.max(F.when(~F.col("full"), F.col("level"))).over(every))
            .withColumn("target", F.when(F.col("full"), F.col("bound")).otherwise(F.col("common_level") * F.col("weight")))
            .select(*sizes.columns, "target"))


def _before(value: str, *keys: str, order: str) -> Column:
    """The sum of ``value`` over the earlier rows that share ``keys``."""
    rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(*_BEFORE)
    return F.coalesce(F.sum(value).over(rows), F.lit(0))


def mix_sources(docs: DataFrame, seed: int = 1, **mixing) -> DataFrame:
    """How often the mix takes each document: its columns and ``size, source_size, target, copies, taken``.

    ``docs`` has ``doc_id, text, source``; other columns are kept, except
    those with one of the new names, which are replaced. ``mixing`` goes to
    :func:`source_targets`. Null texts have size 0; documents of size 0 can
    be taken and add no words. A null source is a source of its own.
    Repeated rows are separate documents. The same rows and seed give the
    same mix.
    """
    new = ("size", "source_size", "target", "copies", "taken")
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    pick = F.xxhash64("doc_id", "text", F.lit(seed))
    # Other columns get names that the mix does not use, and their own back in the end.
    own = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source", *new)}
    placed = (docs.drop(*new).withColumnsRenamed(own).withColumn("size", word_count("text")).withColumn("_key", key).withColumn("_pick", pick)
              .withColumn("_slice", F.pmod("_pick", F.lit(SLICES))))

    slices = placed.groupBy("_key", "source", "size", "_slice").agg(F.count("*").alias("n"))
    sizes = slices.groupBy("_key", "source", "size").agg(F.sum("n").alias("n"))
    sources = sizes.groupBy("_key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, **mixing)
    sizes = sizes.select("_key", "size", _before("n", "_key", order="size").alias("_smaller"))
    starts = (slices.select("_key", "size", "_slice", _before("n", "_key", "size", order="_slice").alias("_earlier"))
              .join(sizes, ["_key", "size"]).join(targets.drop("source"), "_key")
              .select("_key", "size", "_slice", (F.col("_smaller") + F.col("_earlier")).alias("_start"),
                      "source_size", "target"))

    within = Window.partitionBy("_key", "size", "_slice").orderBy("_pick")
    rate = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    offset = (F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 20)) + 0.5) / (1 << 20)
    crossed = lambda rank: F.floor(rank * F.col("_rate") + F.col("_offset"))
    return (placed.withColumn("_rank", F.row_number().over(within)).join(starts, ["_key", "size", "_slice"])
            .withColumn("_rank", F.col("_rank") + F.col("_start"))
            .withColumn("_rate", rate).withColumn("_offset", offset)
            .withColumn("copies", crossed(F.col("_rank")) - crossed(F.col("_rank") - 1))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns if c not in new), *new))


def mixed_documents(docs: DataFrame, **mixing) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns only."""
    # Columns get names that the mix does not use, and their own back afterwards.
    own = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    taken = mix_sources(docs.withColumnsRenamed(own), **mixing).where("copies > 0")
    return (taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns)))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the standard mix of sources takes."""
    return (mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))
