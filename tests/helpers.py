"""Shared helpers: compare a DataFrame with rows from DuckDB, order-insensitively."""

import datetime
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck(data_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    res = con.sql(sql)
    return res.columns, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=sort_key)


def counting_reads(df):
    """``df``, and an accumulator of the rows that were read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)
    return df.sparkSession.createDataFrame(df.rdd.map(lambda row: read.add(1) or row), df.schema), read
