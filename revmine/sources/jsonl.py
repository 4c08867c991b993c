"""JSON Lines readers for review and business exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_fields(spark: SparkSession, path: str, schema: T.StructType,
                     mode: str = "FAILFAST") -> DataFrame:
    """Read JSON Lines keeping only the fields of ``schema``.

    Missing keys become null; malformed lines fail the read under FAILFAST,
    or become null rows under PERMISSIVE.
    """
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines and let Spark infer the schema (one extra pass)."""
    return spark.read.json(path)


def read_json_objects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines strictly: every line is one whole JSON object, or the read fails.

    Fields that are missing are null, those that ``schema`` lacks are ignored.
    """
    lines = spark.read.text(path)
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    whole = F.coalesce(alone & F.col("value").rlike(r"^[ \t]*\{"), F.lit(False))
    fields = F.from_json("value", schema, {"mode": "FAILFAST", "allowSingleQuotes": "false"})
    wrong = F.raise_error(F.concat(F.lit("not one JSON object: "), F.substring("value", 1, 200)))
    return lines.select(F.when(whole, fields).otherwise(wrong).alias("row")).select("row.*")
