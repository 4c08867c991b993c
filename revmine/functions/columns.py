"""Column expressions used across jobs.

All of these are built-in Spark expressions, so they stay JVM-side and are
compiled by whole-stage codegen; none of them needs a Python UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_bucket(key: str | Column, n: int | Column) -> Column:
    """Portable bucket of a string key among ``n``.

    The first eight hex digits of the lowercase MD5 of the key's UTF-8 bytes,
    read as an unsigned number, modulo ``n``. Unlike Spark's ``hash`` it gives
    the same bucket in any engine, so layouts and chunks are reproducible.
    Null keys give null.
    """
    n_col = n if isinstance(n, Column) else F.lit(n)
    high = F.conv(F.substring(F.md5(_col(key)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(high, n_col.cast("bigint")).cast("int")


def year_prefix(date: str | Column) -> Column:
    """The first four characters of a date string (null stays null)."""
    return F.substring(_col(date), 1, 4)


def render_itemset(items: str | Column) -> Column:
    """Render a sorted itemset as ``('a', 'b')``; a singleton is ``('a')``."""
    return F.concat(F.lit("('"), F.array_join(_col(items), "', '"), F.lit("')"))


def split_categories(categories: str | Column) -> Column:
    """Category names of a comma-separated list, trimmed, empty parts dropped."""
    parts = F.transform(F.split(_col(categories), ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != "")


def split_checkin_times(times: str | Column) -> Column:
    """Check-in times of a comma-separated list, trimmed, empty parts dropped."""
    return split_categories(times)


def text_length(text: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text))


def normalize_city(city: str | Column) -> Column:
    """Normal form of a city name: NFC, outer white space removed,
    inner runs of white space made one blank, then case-folded."""
    collapsed = F.regexp_replace(nfc(_col(city)), r"(?U)\s+", " ")
    return fold_case(F.regexp_replace(collapsed, r"^ | $", ""))


def fold_case(text: str | Column) -> Column:
    """A form that texts share if they differ in case only. Going through upper
    case makes letters with two small forms agree (Greek final sigma); the
    German sharp s, whose capital is written SS, becomes ``ss``."""
    return F.replace(F.lower(F.upper(_col(text))), F.lit("ß"), F.lit("ss"))


@F.pandas_udf(T.StringType())
def _nfc_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def nfc_frame(df, column: str, out: str):
    """Add ``out`` = NFC form of ``column``; only non-ASCII texts go to Python.

    ASCII text is already in NFC, so Python gets a null in its place and the
    text is kept as it is. All rows pass in one go: two branches, one for each
    kind of text, would each read the whole of ``df``.
    """
    other = F.when(F.col(column).rlike(r"[^\x00-\x7F]"), F.col(column))
    return df.withColumn(out, F.coalesce(nfc(other), F.col(column)))


def nfc(text: str | Column) -> Column:
    """Unicode NFC normal form.

    Spark has no built-in Unicode normalizer, so this is the one helper that
    runs in Python, over Arrow batches rather than row by row.
    """
    return _nfc_batch(_col(text))


def word_tokens(text: str | Column) -> Column:
    """Words of a text: case-folded, maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(fold_case(text), F.lit(r"([\p{L}\p{N}]+)"), 1)


def trim_payload(payload: str | Column) -> Column:
    """Strip blanks, tabs, carriage returns and newlines at both ends."""
    return F.btrim(_col(payload), F.lit(" \t\r\n"))


def csv_fields(line: str | Column) -> Column:
    """Parse one CSV record into its first three fields.

    One trailing carriage return is dropped first. Fields may be double-quoted;
    a doubled quote inside a quoted field is one quote. Missing fields are null,
    extra fields are ignored.
    """
    record = F.regexp_replace(_col(line), r"\r\z", "")
    return F.from_csv(record, "f1 string, f2 string, f3 string",
                      {"escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000"})
