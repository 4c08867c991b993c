"""Name DataFrames as session views and query them in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each frame as a temporary view under its name, then run ``sql``.

    Catalyst plans the SQL and the DataFrames as one plan, so filters in the
    SQL still reach the scans behind the views.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
