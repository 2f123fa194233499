"""Similar vectors, for search and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.nearest import nearest_neighbors
from wayfare.sources.tables import read_table


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most similar other vectors of each vector, with their cosine similarity."""
    found = nearest_neighbors(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding", k=10)
    return found.toDF("vec_id", "rank", "neighbor_id", "similarity")
