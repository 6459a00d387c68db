"""Models over staged reports: review triage and location hotspots.

Both work on the current version of each report (latest update per id), so
a report that was re-extracted several times counts once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortlake.operators.latest import latest_versions
from sortlake.operators.ml import approval_model, approval_scores, center_coordinates, location_clusters
from sortlake.plans.staging import staged_plan
from sortlake.sources.files import lake_for

TEXT = ["title", "description"]
CATEGORIES = ["report_type", "waste_type", "province"]
HOTSPOTS = 8


def _current_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_versions(staged_plan(spark, source_dir, "reports"), "id", "updated_at")


def report_triage_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score reports awaiting review by their chance of approval.

    A logistic regression learns from reviewed reports (approved = 1,
    rejected = 0) and scores every report whose status is ``need review``.
    """
    reports = _current_reports(spark, source_dir)
    labeled = reports.filter(F.col("status").isin("approve", "reject")).withColumn(
        "label", (F.col("status") == "approve").cast("double"))
    pending = reports.filter(F.col("status") == "need review")
    path = lake_for(spark, source_dir).path("models", "report_triage")
    approval_model(labeled, TEXT, CATEGORIES, "latitude", "longitude").write().overwrite().save(path)
    # A fitted model holds its training summary, and with it the session; the stored one does not.
    model = PipelineModel.load(path)
    scored = approval_scores(model, pending, TEXT, "latitude", "longitude")
    return scored.select("id", "report_type", "waste_type", "city", "province", "approval_probability")


def report_hotspot_clusters(spark: SparkSession, source_dir: str, k: int = HOTSPOTS) -> DataFrame:
    """Group valid report locations into ``k`` hotspots; one row per hotspot.

    Returns the hotspot number, its centre and the number of reports in it.
    """
    reports = _current_reports(spark, source_dir).select("id", "latitude", "longitude")
    model, assigned = location_clusters(reports, "latitude", "longitude", k)
    counts = assigned.groupBy("hotspot").agg(F.count(F.lit(1)).alias("n_reports"))
    centers = [(i, *center_coordinates(*map(float, c))) for i, c in enumerate(model.clusterCenters())]
    frame = spark.createDataFrame(centers, "hotspot int, center_latitude double, center_longitude double")
    return frame.join(counts, "hotspot", "left").select(
        "hotspot", "center_latitude", "center_longitude",
        F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"))
