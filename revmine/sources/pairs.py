"""Raw lines of exported user-business pair files into clean pairs.

Each line is parsed as one CSV record by Spark's own CSV parser (quotes and
doubled quotes honoured), so files written by any CSV writer read back the
same, including headers repeated inside files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmine.functions import csv_fields

HEADER = "user_id"


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select("source_file", "line_no", "line", csv_fields("line").alias("_f"),
                        F.regexp_replace("line", '"([^"]|"")*"', "").contains(",").alias("_comma"))


def _skip_cause() -> Column:
    f1, f2 = F.col("_f.f1"), F.col("_f.f2")
    return (
        F.when(f2.isNull() & ~F.col("_comma"), F.lit("too_few_fields"))
        .when(f1.isNull() | (f1 == "") | f2.isNull() | (f2 == ""), F.lit("empty_field"))
        .when(f1 == HEADER, F.lit("header"))
    )


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, user_id, business_id) for each usable line.

    Skipped: lines with fewer than two fields, an empty first or second field,
    or a first field exactly ``user_id`` (a header, wherever it occurs). Extra
    fields are ignored; values are kept as written.
    """
    parsed = _fields(lines)
    return parsed.where(_skip_cause().isNull()).select(
        "source_file", "line_no", F.col("_f.f1").alias("user_id"), F.col("_f.f2").alias("business_id"))


def pair_line_rejects(lines: DataFrame) -> DataFrame:
    """The skipped lines with their cause: too_few_fields, empty_field or header."""
    parsed = _fields(lines)
    return parsed.where(_skip_cause().isNotNull()).select("source_file", "line_no", "line",
                                                          _skip_cause().alias("cause"))


def reject_counts(lines: DataFrame) -> DataFrame:
    """Skipped lines per cause, the side output of parsing."""
    return pair_line_rejects(lines).groupBy("cause").agg(F.count(F.lit(1)).alias("n_lines"))


def read_pair_csv(spark, path: str) -> DataFrame:
    """Read exported pair CSV files (any number) as raw lines, keeping the file
    name and the 1-based line number, ready for :func:`parse_pair_lines`.

    Lines are numbered within each block of a file that Spark reads as one split,
    after the lines of the blocks before it, so no task holds a whole file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_order"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_lines")).select(
        "source_file", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("_order"))
    return lines.join(blocks, ["source_file", "_block"]).select(
        "source_file", (F.col("_before") + within).cast("bigint").alias("line_no"), "line")
