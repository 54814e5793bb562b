"""Segment products by clustering their review text."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsift.functions.vectors import ml_vector_fields
from starsift.operators.similarity import PARENT_KEY
from starsift.sources.scratch import new_scratch_path


def cluster_products(vectors: DataFrame, k: int = 20, seed: int = 1) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each vector from ``build_product_vectors``."""
    features_df = _materialize_features(vectors)
    if features_df.isEmpty():
        return features_df.select(*PARENT_KEY, F.lit(0).alias("cluster_id"))
    model = KMeans(
        k=k, seed=seed, maxIter=20, tol=0.01, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _materialize_features(vectors: DataFrame) -> DataFrame:
    """Round-trip the vectors through Parquet to get MLlib ``features``, which SQL cannot build."""
    spark = vectors.sparkSession
    path = new_scratch_path(spark, "points")
    features = ml_vector_fields(F.col("n_words"), F.col("token_ids"), F.col("weights"))
    vectors.select(*PARENT_KEY, features.alias("features")).write.parquet(path)
    schema = StructType(
        [*vectors.select(*PARENT_KEY).schema, StructField("features", VectorUDT())]
    )
    return spark.read.schema(schema).parquet(path)
