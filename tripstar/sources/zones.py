"""Reading the zone lookup and the zone shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.geometry import outer_ring
from tripstar.functions.text import null_if_token
from tripstar.schemas import ZONE_LOOKUP_SCHEMA, ZONE_SHAPES_SCHEMA


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, schema=schema, multiLine=True, escape='"')
    if path.lower().endswith(".json"):
        # Services send ids as numbers or as text; text holds both until the cast.
        plain = T.StructType([f if isinstance(f.dataType, T.StructType) else T.StructField(f.name, T.StringType())
                              for f in schema])
        rows = spark.read.option("multiLine", True).schema(plain).json(path)
        return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).parquet(path)


def zone_lookup_from(df: DataFrame) -> DataFrame:
    """Zone lookup rows with missing-value text tokens turned into NULL."""
    return df.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        null_if_token("Borough").alias("Borough"),
        null_if_token("Zone").alias("Zone"),
        null_if_token("service_zone").alias("service_zone"),
    )


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup (CSV with header, or Parquet) as the load reads it."""
    return zone_lookup_from(_read(spark, path, ZONE_LOOKUP_SCHEMA))


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Raw zone shapes (Parquet, or a JSON array of objects) with their geometry."""
    return _read(spark, path, ZONE_SHAPES_SCHEMA)


def zone_rings_from(shapes: DataFrame) -> DataFrame:
    """Shapes cut down to the outer ring of their first polygon, in source order."""
    return shapes.select(
        "objectid",
        F.col("location_id").try_cast("int").alias("location_id"),
        "zone",
        "borough",
        outer_ring("the_geom").alias("ring"),
    )


def scan_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Read zone shapes: objectid, int location_id, zone, borough and outer ring."""
    return zone_rings_from(read_zone_shapes(spark, path))
