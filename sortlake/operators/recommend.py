"""Recommend items to users from the pairs of who took up what.

``fit_tastes`` factorises the pairs (implicit feedback, alternating least
squares), so that the product of a user's and an item's factors tells how well
they fit. Scoring every user with every item would grow with the product of
both, so users of similar taste share one ranking:

1. The users' factors are grouped into a fixed number of tastes.
2. Each taste ranks all items; the ranking is kept in blocks of equal length.
3. A user with ``n`` items reads the first blocks of the taste's ranking, up to
   ``n`` places more than are wanted. So enough items remain for every user
   once the known ones are left out.
4. What remains is ordered by the user's own factors.

The rows read are the number of pairs and a fixed number for each user.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortlake.sources.files import checkpointed

FACTORS, REGULARISATION, CONFIDENCE, ROUNDS = 8, 0.1, 10.0, 8
TASTES = 32
#: Places of a ranking in one block, and places that a user reads beyond the known items.
BLOCK, SPARE = 64, 50
#: Ids are numbered within so many groups first, as no task may see them all.
NUMBERING_GROUPS = 1024
#: Items against which a held-back item is ranked; with fewer items the measure is exact.
RANKED_ITEMS = 2000


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """``column, name``: each distinct non-null value with a number from 0, without gaps."""
    grouped = checkpointed(values.where(F.col(column).isNotNull()).select(column).distinct()
                           .withColumn("__group", F.pmod(F.xxhash64(column), F.lit(NUMBERING_GROUPS))))
    sizes = grouped.groupBy("__group").agg(F.count("*").alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("__group").orderBy(column)) - 1
    return (grouped.join(sizes.select("__group", before.alias("__start")), "__group")
            .select(column, (F.col("__start") + place).cast("int").alias(name)))


def fit_tastes(pairs: DataFrame, seed: int = 7) -> ALSModel:
    """Factorise distinct pairs ``user_no, item_no``."""
    als = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=REGULARISATION, implicitPrefs=True, alpha=CONFIDENCE, seed=seed,
              userCol="user_no", itemCol="item_no", ratingCol="taken", checkpointInterval=4)
    return als.fit(pairs.withColumn("taken", F.lit(1.0)))


def _fit(a: str | Column, b: str | Column) -> Column:
    """The product of two arrays of factors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)


def _taste_rankings(items: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """``taste, block, items``: all items in the order of each taste, cut into blocks."""
    tastes = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    scored = (items.select("item_no", "factors", F.posexplode(tastes).alias("taste", "centre"))
              .select("taste", "item_no", "factors", _fit("factors", "centre").alias("score")))
    # Places are counted within ranges of the score first, so that no task holds a whole ranking.
    ordered = scored.repartitionByRange("taste", F.desc("score"), "item_no").sortWithinPartitions("taste", F.desc("score"), "item_no")
    ordered = checkpointed(ordered.withColumn("part", F.spark_partition_id()))
    sizes = ordered.groupBy("taste", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("taste").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("taste", "part").orderBy(F.desc("score"), "item_no")) - 1
    return (ordered.withColumn("place", place).join(sizes.select("taste", "part", before.alias("start")), ["taste", "part"])
            .groupBy("taste", F.floor((F.col("start") + F.col("place")) / BLOCK).alias("block"))
            .agg(F.collect_list(F.struct("item_no", "factors")).alias("items")))


def recommended(model: ALSModel, pairs: DataFrame, k: int) -> DataFrame:
    """``user_no, rank, item_no, score``: ``k`` items for each user that the user has no pair with, best first.

    Users get fewer only if fewer such items are left.
    """
    users = model.userFactors.select(F.col("id").alias("user_no"), F.col("features").alias("factors"))
    items = model.itemFactors.select(F.col("id").alias("item_no"), F.col("features").alias("factors"))
    vectors = users.withColumn("vector", array_to_vector(F.col("factors").cast("array<double>")))
    tastes = KMeans(k=TASTES, seed=7, maxIter=10, featuresCol="vector", predictionCol="taste").fit(vectors)
    known = pairs.groupBy("user_no").agg(F.count("*").alias("n"))
    last = F.floor((F.col("n") + k + SPARE - 1) / BLOCK)
    readers = (tastes.transform(vectors).join(known, "user_no")
               .select("user_no", "factors", "taste", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block")))
    rankings = _taste_rankings(items, tastes.clusterCenters())
    read = (readers.join(rankings, ["taste", "block"]).select("user_no", "factors", F.explode("items").alias("item"))
            .select("user_no", F.col("item.item_no").alias("item_no"), _fit("factors", "item.factors").alias("score")))
    new = read.join(pairs.select("user_no", "item_no"), ["user_no", "item_no"], "left_anti")
    best = Window.partitionBy("user_no").orderBy(F.desc("score"), "item_no")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_no", "rank", "item_no", "score")


def held_back(pairs: DataFrame) -> DataFrame:
    """One pair of each tenth user with two or more, the same ones each time."""
    return (pairs.where(F.pmod(F.xxhash64("user_no", F.lit("held back")), F.lit(10)) == 0)
            .groupBy("user_no").agg(F.count("*").alias("n"), F.min_by("item_no", F.xxhash64("user_no", "item_no")).alias("item_no"))
            .where("n > 1").select("user_no", "item_no"))


def placement(model: ALSModel, held: DataFrame, pairs: DataFrame) -> float | None:
    """Where held-back items stand on average among the items their users have no pair with: 0 is first, 1 last.

    ``pairs`` are those that the model learned from. Items that it never saw count as last.
    """
    items = model.itemFactors
    if items.count() > RANKED_ITEMS:
        items = items.orderBy(F.xxhash64("id")).limit(RANKED_ITEMS)
    rows = items.collect()
    ids, factors = np.array([r.id for r in rows]), np.array([r.features for r in rows])
    known = pairs.join(held.select("user_no"), "user_no").where(F.col("item_no").isin(ids.tolist())).groupBy("user_no").agg(F.collect_set("item_no").alias("known"))
    asked = (held.join(known, "user_no", "left")
             .join(model.userFactors.select(F.col("id").alias("user_no"), F.col("features").alias("user")), "user_no")
             .join(model.itemFactors.select(F.col("id").alias("item_no"), F.col("features").alias("item")), "item_no", "left"))

    def places(batches):
        for batch in batches:
            out = []
            for user, item, item_no, seen in zip(batch["user"], batch["item"], batch["item_no"], batch["known"], strict=True):
                others = ids != item_no
                if seen is not None:
                    others &= ~np.isin(ids, seen)
                if item is None:
                    out.append(1.0)
                elif others.any():
                    scores, own = factors[others] @ user, float(np.dot(user, item))
                    out.append(float(np.mean(scores > own) + np.mean(scores == own) / 2))
            yield pd.DataFrame({"place": out})

    return asked.select("user", "item", "item_no", "known").mapInPandas(places, "place double").agg(F.avg("place")).collect()[0][0]
