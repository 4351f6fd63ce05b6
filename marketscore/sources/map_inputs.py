"""Readers of the map inputs: the market coordinate list and boundary layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscore.session import read_table

LOCATION_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The monitoring tool's market coordinate list as CSV; ``NA`` marks a missing value."""
    return (spark.read.schema(LOCATION_SCHEMA).option("header", True).option("nullValue", "NA")
            .option("escape", '"').csv(path))


def read_boundaries(spark: SparkSession, data_dir: str, layer: str) -> tuple[DataFrame, DataFrame]:
    """(features, vertices) of one named boundary layer; the layer filter reaches the Parquet scan."""
    features = read_table(spark, data_dir, "boundary_features").where(F.col("layer") == layer)
    vertices = read_table(spark, data_dir, "boundary_vertices").where(F.col("layer") == layer)
    return features, vertices
