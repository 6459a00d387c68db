"""Videos for users who comment, learned from who comments on which videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortlake.operators.recommend import fit_tastes, held_back, numbered, placement, recommended
from sortlake.plans.warehouse import fact_plan
from sortlake.sources.files import checkpointed, lake_for, write_table

VIDEOS_PER_USER = 5


def video_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five videos for each commenter that they have not commented on, the best first.

    The fitted model is stored under ``models/video_recommendations`` of the
    lake, together with the numbers that stand for users and videos and the
    quality measured on held-back comments.
    """
    lake = lake_for(spark, source_dir)
    folder = lake.path("models", "video_recommendations")
    fact = fact_plan(spark, source_dir, "fact_videos_comment").where("user_id IS NOT NULL").select("user_id", "id").distinct()
    taken = checkpointed(fact.withColumnRenamed("id", "video_id"))
    users, videos = checkpointed(numbered(taken, "user_id", "user_no")), checkpointed(numbered(taken, "video_id", "item_no"))
    pairs = checkpointed(taken.join(users, "user_id").join(videos, "video_id").select("user_no", "item_no"))
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, video_id bigint, score double")

    held = checkpointed(held_back(pairs))
    others = pairs.join(held, ["user_no", "item_no"], "left_anti")
    place = None if held.isEmpty() else placement(fit_tastes(others), held, others)
    write_table(spark.createDataFrame([(place, held.count())], "mean_place double, held_back bigint"), f"{folder}/quality")

    model = fit_tastes(pairs)
    model.write().overwrite().save(f"{folder}/factors")
    write_table(users, f"{folder}/users")
    write_table(videos, f"{folder}/videos")
    return (recommended(model, pairs, VIDEOS_PER_USER).join(users, "user_no").join(videos, "item_no")
            .select("user_id", "rank", "video_id", "score"))
