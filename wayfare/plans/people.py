"""Mean of a value per key over keyed (name, age) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans import inputs


def mean_by_key(pairs: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of non-null ``value`` per exact ``key``; all-null keys give null.

    ``avg`` keeps a (sum, count) buffer per key and merges partial buffers
    after the map side, so a key holding a large share of rows costs one
    buffer per task, not one row per pair in the shuffle.
    """
    return pairs.groupBy(key).agg(F.avg(F.col(value)).cast("double").alias(out))


def mean_age_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean age per name, names compared exactly as stored."""
    return mean_by_key(inputs.person_ages(spark, source_dir), "name", "age", "avg_age")


MEAN_AGE_BY_NAME_SQL = "SELECT name, CAST(AVG(age) AS DOUBLE) AS avg_age FROM person_ages GROUP BY 1"
