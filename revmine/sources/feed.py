"""The raw review feed: typed events, quarantined rejects and a field profile.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps each value's JSON type, so a number can be told from a numeric string
and a missing key from a JSON null. Parsing never fails a job: bad payloads
get a reason and go to the quarantine side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.functions import trim_payload

# The typed event; the parser projects every payload onto exactly these fields.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

REJECT_COLUMNS = ["event_id", "arrived_at", "payload", "reason"]
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _get(path: str, dtype: str | None = None) -> Column:
    if dtype is None:
        return F.expr(f"try_variant_get(_v, '$.{path}')")
    return F.expr(f"try_variant_get(_v, '$.{path}', '{dtype}')")


def _type_of(path: str) -> Column:
    return F.schema_of_variant(_get(path))


def _last_of_each_key(text: Column) -> Column:
    """An object that repeats keys, which VARIANT refuses, with the last value of each; null for other text."""
    fields = F.map_entries(F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"}))

    def last(found: Column) -> Column:
        return F.filter(found, lambda f, i: ~F.exists(F.slice(found, i + 2, F.size(found)), lambda g: g["key"] == f["key"]))

    once = F.get(F.transform(F.array(fields), last), F.lit(0))
    return F.when(text.startswith("{"), F.to_variant_object(F.map_from_entries(once)))


def classify(feed: DataFrame) -> DataFrame:
    """One row per distinct event_id, judged as by :func:`classify_deliveries`."""
    return classify_deliveries(feed.dropDuplicates(["event_id"]))


def classify_deliveries(events: DataFrame) -> DataFrame:
    """Every row with the parsed payload ``_v`` and ``reason`` (null when the
    payload is usable); an event delivered twice stays twice.

    Reasons, first that applies: empty, malformed (not one complete JSON
    value), not_object, bad_op (op present and not upsert/delete),
    missing_review_id (missing, null, not a string or empty).
    """
    trimmed = trim_payload("payload")
    one_value = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1
    value = F.when(one_value, F.coalesce(F.try_parse_json(F.col("_t")), _last_of_each_key(F.col("_t"))))
    # a filter on the reason moves below plain columns and would parse the payload once for every use; it stays above explode
    parsed = events.withColumn("_t", trimmed).select("*", F.explode(F.array(value)).alias("_v"))
    op_present = _get("op").isNotNull()
    op_ok = (_type_of("op") == "STRING") & _get("op", "string").isin("upsert", "delete")
    rid_ok = (_type_of("review_id") == "STRING") & (F.coalesce(_get("review_id", "string"), F.lit("")) != "")
    reason = (
        F.when(F.col("_t") == "", F.lit("empty"))
        .when(F.col("payload").isNull(), F.lit("empty"))
        .when(F.col("_v").isNull(), F.lit("malformed"))
        .when(~F.col("_t").startswith("{"), F.lit("not_object"))
        .when(op_present & ~op_ok, F.lit("bad_op"))
        .when(~rid_ok, F.lit("missing_review_id"))
    )
    return parsed.withColumn("reason", reason)


def typed_events(classified: DataFrame) -> DataFrame:
    """Usable events projected onto :data:`EVENT_SCHEMA`."""
    ok = classified.where(F.col("reason").isNull())
    stars = F.when(_type_of("stars").rlike(NUMBER_TYPES), _get("stars", "double"))
    return ok.select(
        "event_id", "arrived_at",
        F.coalesce(_get("op", "string"), F.lit("upsert")).alias("op"),
        _get("review_id", "string").alias("review_id"),
        _get("user_id", "string").alias("user_id"),
        _get("business_id", "string").alias("business_id"),
        stars.alias("stars"),
        _get("useful", "bigint").alias("useful"),
        _get("funny", "bigint").alias("funny"),
        _get("cool", "bigint").alias("cool"),
        _get("text", "string").alias("text"),
        _get("date", "string").alias("date"),
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed review events, one per distinct event_id with a usable payload."""
    return typed_events(classify(feed))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Events whose payload cannot be used, with the original payload and reason."""
    return classify(feed).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def _json_type(variant_schema: Column) -> Column:
    return (
        F.when(variant_schema.startswith("OBJECT"), F.lit("object"))
        .when(variant_schema.startswith("ARRAY"), F.lit("array"))
        .when(variant_schema == "STRING", F.lit("string"))
        .when(variant_schema == "BOOLEAN", F.lit("boolean"))
        .when(variant_schema == "VOID", F.lit("null"))
        .when(variant_schema.rlike(NUMBER_TYPES), F.lit("number"))
        .otherwise(F.lower(variant_schema))
    )


def field_profile(feed: DataFrame) -> DataFrame:
    """Top-level fields of object payloads: how many events have each, with
    which JSON types, out of how many object payloads."""
    c = classify(feed)
    objects = c.where(F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT"))
    entries = objects.select(
        "event_id", F.explode(F.map_entries(F.expr("try_variant_get(_v, '$', 'map<string,variant>')"))).alias("e"))
    typed = entries.select("event_id", F.col("e.key").alias("field"),
                           _json_type(F.schema_of_variant(F.col("e.value"))).alias("t"))
    n_objects = objects.agg(F.count(F.lit(1))).scalar()
    return typed.groupBy("field").agg(
        F.count_distinct("event_id").alias("n_events"),
        F.array_sort(F.collect_set("t")).alias("json_types"),
    ).select("field", "n_events", "json_types", n_objects.alias("n_objects"))
