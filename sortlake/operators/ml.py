"""Distributed models over report tables, built from Spark ML stages.

* ``approval_model`` fits a logistic regression that scores how likely a
  report is to be approved, from hashed words of its text, one-hot
  categories and its place.
* ``location_clusters`` groups locations into ``k`` hotspots with k-means
  (k-means|| initialisation, then Lloyd iterations, all distributed).
  Points are clustered as unit vectors on the sphere, so hotspots across
  the antimeridian or near the poles are not split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FEATURES = 1 << 16


def valid_location(lat: Column, lon: Column) -> Column:
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def approval_features(df: DataFrame, text_cols: list[str], lat: str, lon: str) -> DataFrame:
    ok = F.coalesce(valid_location(F.col(lat), F.col(lon)), F.lit(False))
    return df.withColumns({
        "__text": F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols]),
        "__has_place": ok.cast("double"),
        "__lat": F.when(ok, F.col(lat) / 90.0).otherwise(F.lit(0.0)),
        "__lon": F.when(ok, F.col(lon) / 180.0).otherwise(F.lit(0.0)),
    })


def approval_model(labeled: DataFrame, text_cols: list[str], categorical: list[str], lat: str, lon: str,
                   label: str = "label", reg: float = 0.1) -> PipelineModel:
    """Fit the approval model on rows with a 0/1 ``label``."""
    stages = [
        RegexTokenizer(inputCol="__text", outputCol="__words", pattern=r"[^\p{L}\p{N}_']+", toLowercase=True),
        HashingTF(inputCol="__words", outputCol="__tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="__tf", outputCol="__tfidf", minDocFreq=2),
    ]
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"__{c}_idx", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"__{c}_idx" for c in categorical],
                                outputCols=[f"__{c}_oh" for c in categorical], handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=["__tfidf", *[f"__{c}_oh" for c in categorical], "__has_place", "__lat", "__lon"],
        outputCol="__features"))
    stages.append(LogisticRegression(featuresCol="__features", labelCol=label, maxIter=50, regParam=reg,
                                     elasticNetParam=0.0, probabilityCol="__prob", predictionCol="__pred",
                                     rawPredictionCol="__raw"))
    prepared = approval_features(labeled, text_cols, lat, lon).withColumn(label, F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(prepared)


def approval_scores(model: PipelineModel, df: DataFrame, text_cols: list[str], lat: str, lon: str,
                    out: str = "approval_probability") -> DataFrame:
    """``df`` with the model's probability of approval."""
    scored = model.transform(approval_features(df, text_cols, lat, lon))
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("__prob")[1].alias(out))


def location_clusters(points: DataFrame, lat: str, lon: str, k: int, seed: int = 7,
                      max_iter: int = 30) -> tuple[KMeansModel, DataFrame]:
    """Fit k-means on valid locations; returns the model and points with ``hotspot``."""
    rad_lat, rad_lon = F.radians(F.col(lat)), F.radians(F.col(lon))
    xyz = points.filter(valid_location(F.col(lat), F.col(lon))).withColumns({
        "__x": F.cos(rad_lat) * F.cos(rad_lon), "__y": F.cos(rad_lat) * F.sin(rad_lon), "__z": F.sin(rad_lat)})
    assembled = VectorAssembler(inputCols=["__x", "__y", "__z"], outputCol="__v").transform(xyz)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="__v", predictionCol="hotspot",
                   initMode="k-means||", tol=1e-6).fit(assembled)
    assigned = model.transform(assembled).drop("__x", "__y", "__z", "__v")
    return model, assigned


def center_coordinates(x: float, y: float, z: float) -> tuple[float, float]:
    """Latitude and longitude in degrees of a centre vector."""
    import math

    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
