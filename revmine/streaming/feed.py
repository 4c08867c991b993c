"""Structured Streaming jobs over the review feed.

The feed is read with ``readStream`` from a folder (or glob) of Parquet files
and processed in micro-batches with a checkpoint, so a stopped job resumes
where it left off. Results must not depend on how the feed is cut into
batches, on redelivered events, or on replays of a batch after a failure:

* appends (typed events, rejects, late events) skip event ids already stored,
  so a replayed batch adds nothing;
* the reviews table is a table of review versions: each batch appends its
  deciding event per review, and readers take the version that holds. It is
  decided by (arrived_at, event_id), never by batch order, so a late-arriving
  older event cannot override a newer one, and a batch written twice, after a
  crash or a replay, changes nothing.

The feed is far from arrival order (events thousands of hours apart sit next
to each other), so closing windows with a watermark would drop real events;
keyed merges keep the results exact instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from revmine.sources import feed as feed_source
from revmine.sources import tables

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
LATENESS_HOURS = 48
# A batch takes files up to this size (at least one): every batch has a fixed cost, so their number must follow the feed's size, not its files.
BATCH_BYTES = 256 << 20


def feed_stream(spark: SparkSession, source: str, bytes_per_batch: int | None = None) -> DataFrame:
    """The raw feed as a stream from a folder or glob of Parquet files, ``BATCH_BYTES`` a batch unless told otherwise."""
    return (spark.readStream.schema(tables.REVIEW_FEED).option("maxBytesPerTrigger", bytes_per_batch or BATCH_BYTES)
            .parquet(source))


def feed_source_of(data_dir: str) -> str:
    """A glob naming the feed table of a folder of tables."""
    return f"{data_dir.rstrip('/')}/review_feed.parque[t]"


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
         until_done: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()
    return query


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    if not _exists(spark, path, schema):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return False
        raise
    return True


def add_new_events(events: DataFrame, path: str, schema: T.StructType) -> None:
    """As ``_append_new``, for a table that may not exist yet."""
    _ensure_table(events.sparkSession, path, schema)
    _append_new(events, path, schema)


def _append_new(batch: DataFrame, path: str, schema: T.StructType, key: str = "event_id") -> None:
    """Append rows whose key is not stored yet (idempotent under replays)."""
    spark = batch.sparkSession
    stored = spark.read.schema(schema).parquet(path).select(key)
    batch.join(stored, key, "left_anti").select(*schema.fieldNames()).write.mode("append").parquet(path)


# --- ingest: typed events and quarantine --------------------------------------------------

REJECT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType())])


def ingest_feed(spark: SparkSession, source: str, events_path: str, rejects_path: str, checkpoint: str,
                until_done: bool = True):
    """Stream the feed into a typed events table and a quarantine table,
    exactly once per event id across redeliveries, replays and restarts."""
    _ensure_table(spark, events_path, feed_source.EVENT_SCHEMA)
    _ensure_table(spark, rejects_path, REJECT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = feed_source.classify(batch).persist()
        _append_new(feed_source.typed_events(classified), events_path, feed_source.EVENT_SCHEMA)
        _append_new(classified.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames()),
                    rejects_path, REJECT_SCHEMA)
        classified.unpersist()

    return _run(feed_stream(spark, source), handle, checkpoint, until_done)


# --- keyed merge of review versions --------------------------------------------------------

STATE_SCHEMA = T.StructType(
    [f for f in tables.REVIEWS.fields]
    + [T.StructField("_at", T.TimestampType()), T.StructField("_eid", T.LongType()), T.StructField("_deleted", T.BooleanType())])


def init_state(base: DataFrame | None, path: str, spark: SparkSession) -> None:
    """Create the table of review versions, from ``base`` reviews (which any event
    replaces) or empty. A table that exists is left as it is, so a stream can go on."""
    if _exists(spark, path, STATE_SCHEMA):
        return
    if base is None:
        _ensure_table(spark, path, STATE_SCHEMA)
        return
    base.select(*REVIEW_COLUMNS, F.lit(None).cast("timestamp").alias("_at"), F.lit(None).cast("bigint").alias("_eid"),
                F.lit(False).alias("_deleted")).write.mode("append").parquet(path)


def merge_versions(spark: SparkSession, path: str, events: DataFrame, keep: str = "latest",
                   skip_stored: bool = False) -> None:
    """Add a batch's versions (typed events, with op) to the table at ``path``.

    Only the batch is read: it is reduced to its deciding event per review and
    appended. :func:`current_reviews` picks the version that holds, so a batch
    that is written twice, after a crash or a replay, changes nothing. Deletes
    are versions too, so an older event arriving later cannot bring the review back.
    With ``skip_stored``, the stored event ids are read too, and a repeated batch adds no rows.
    """
    new = _deciding(events.select(*REVIEW_COLUMNS, F.col("arrived_at").alias("_at"), F.col("event_id").alias("_eid"),
                            (F.col("op") == "delete").alias("_deleted")), keep)
    if skip_stored:
        stored = spark.read.schema(STATE_SCHEMA).parquet(path).select("_eid")
        new = new.join(stored, "_eid", "left_anti").select(*STATE_SCHEMA.fieldNames())
    new.write.mode("append").parquet(path)


def _deciding(versions: DataFrame, keep: str) -> DataFrame:
    """Per review the version with the largest (``latest``) or smallest (``earliest``)
    arrival time and event id; one from an event always beats one without."""
    fields = [c for c in STATE_SCHEMA.fieldNames() if c not in ("review_id", "_at", "_eid")]
    from_event = F.col("_at").isNotNull() if keep == "latest" else F.col("_at").isNull()
    pick = F.max if keep == "latest" else F.min
    best = versions.groupBy("review_id").agg(pick(F.struct(from_event.alias("_first"), "_at", "_eid", *fields)).alias("_v"))
    return best.select("review_id", "_v.*").select(*STATE_SCHEMA.fieldNames())


def current_reviews(spark: SparkSession, path: str, keep: str = "latest") -> DataFrame:
    versions = spark.read.schema(STATE_SCHEMA).parquet(path)
    return _deciding(versions, keep).where(~F.col("_deleted")).select(*REVIEW_COLUMNS)


def only(events: DataFrame, *columns: str) -> DataFrame:
    """Events with null in the review columns that are not in ``columns``."""
    unused = [c for c in REVIEW_COLUMNS if c not in ("review_id", *columns)]
    return events.withColumns({c: F.lit(None).cast(feed_source.EVENT_SCHEMA[c].dataType) for c in unused})


def upsert_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  base: DataFrame | None = None, keep: str = "latest",
                  select_events: Callable[[DataFrame], DataFrame] | None = None, columns: tuple[str, ...] = tuple(REVIEW_COLUMNS),
                  until_done: bool = True):
    """Keep a keyed review table current from the feed, batch by batch; review columns that are not in ``columns`` stay null.

    ``select_events`` may use the events several times; one that is delivered twice is there twice.
    """
    init_state(base, table_path, spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # one event per review is kept, so repeated deliveries need no removal of their own; all tasks share the parsing, however few files there are
        events = feed_source.typed_events(feed_source.classify_deliveries(batch.repartition("event_id")))
        if select_events is None:
            merge_versions(spark, table_path, only(events, *columns), keep)
            return
        parsed = events.persist()
        merge_versions(spark, table_path, only(select_events(parsed), *columns), keep)
        parsed.unpersist()

    return _run(feed_stream(spark, source), handle, checkpoint, until_done)


# --- review time and lateness --------------------------------------------------------------

def review_time(date: str = "date"):
    """The review time: the first 19 characters of the date as a UTC time
    ``YYYY-MM-DD HH:MM:SS`` with 'T' or a blank in the middle; null if unreadable."""
    text = F.substring(F.col(date), 1, 19)
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(F.regexp_replace(text, "T", " "), F.lit(" UTC")),
                                F.lit("yyyy-MM-dd HH:mm:ss z"))
    return F.when(ok, parsed)


def is_late(events: DataFrame) -> DataFrame:
    lag = F.unix_micros("arrived_at") - F.unix_micros("_rt")
    return events.withColumn("_late", lag > F.lit(LATENESS_HOURS * 3600 * 1_000_000))


# --- jobs ----------------------------------------------------------------------------------

def _job_dirs(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run. To go on with a stream later, give its job a folder as ``root``."""
    from revmine.session import work_dir

    return work_dir(spark, job)


def review_feed_stream_ingest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or _job_dirs(spark, "feed_ingest")
    ingest_feed(spark, feed_source_of(data_dir), f"{root}/events", f"{root}/rejects", f"{root}/checkpoint")
    return spark.read.schema(feed_source.EVENT_SCHEMA).parquet(f"{root}/events")


def review_feed_stream_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from revmine.plans.statistics import distinct_reviews

    root = root or _job_dirs(spark, "feed_upsert")
    base = distinct_reviews(tables.reviews(spark, data_dir))
    upsert_stream(spark, feed_source_of(data_dir), f"{root}/reviews", f"{root}/checkpoint", base=base)
    return current_reviews(spark, f"{root}/reviews")


def business_rating_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running count and mean rating per business: each review's latest
    version counts, deletes remove it, an edit to another business moves it."""
    root = root or _job_dirs(spark, "business_rating")
    upsert_stream(spark, feed_source_of(data_dir), f"{root}/state", f"{root}/checkpoint",
                  columns=("business_id", "stars"))
    current = current_reviews(spark, f"{root}/state").where(F.col("business_id").isNotNull())
    return current.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))


def count_changes(events: DataFrame) -> DataFrame:
    """(business_id, change) as a stream: what new events change in the number of reviews per business.

    A review counts for the business of its earliest event by (arrived_at, event_id). An earlier one that arrives
    later moves the review: -1 for the old business, +1 for the new. The state store keeps time, id and business of
    each review's events, with the time of their batch, which stays the same if the batch is repeated.
    """
    now = F.current_timestamp()
    event = F.struct(F.unix_micros("arrived_at").alias("at"), "event_id", "business_id")
    seen = events.select("review_id", F.struct(event.alias("event"), now.alias("batch")).alias("e")).groupBy("review_id").agg(F.collect_set("e").alias("seen"))
    first = seen.select(F.array_min("seen.event")["business_id"].alias("new"),
                        F.array_min(F.filter("seen", lambda e: e["batch"] != now)["event"])["business_id"].alias("old"))
    changes = F.array(F.struct(F.col("new").alias("business_id"), F.lit(1).cast("long").alias("change")),
                      F.struct(F.col("old").alias("business_id"), F.lit(-1).cast("long").alias("change")))
    return first.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.inline(changes)).where(F.col("business_id").isNotNull())


COUNTS = "business_id string, n_reviews long"
RANKING = "rank int, business_id string, n_reviews long"


def streaming_top_businesses_job(spark: SparkSession, data_dir: str, k: int = 10, root: str | None = None) -> DataFrame:
    """Live top-k businesses by new reviews: each review counts for the
    business of its earliest upsert; the ranking table is rewritten after
    every batch.

    A batch reads its own events, the state of their reviews and one count per business, never earlier events.
    """
    from revmine.operators.ranking import top_k

    root = root or _job_dirs(spark, "top_businesses")
    ranking = f"{root}/ranking"
    # batches write their counts in turns, so one that is repeated after a crash still finds those it began with
    turns = [f"{root}/counts-{i}" for i in range(2)]
    for path, schema in ((ranking, RANKING), (turns[0], COUNTS), (turns[1], COUNTS)):
        _ensure_table(spark, path, T.StructType.fromDDL(schema))

    def handle(changes: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(COUNTS).parquet(turns[(batch_id + 1) % 2])
        both = before.unionByName(changes.select("business_id", F.col("change").alias("n_reviews")))
        both.groupBy("business_id").agg(F.sum("n_reviews").alias("n_reviews")).where("n_reviews > 0").write.mode("overwrite").parquet(turns[batch_id % 2])
        best = top_k(spark.read.schema(COUNTS).parquet(turns[batch_id % 2]), [F.desc("n_reviews"), F.asc("business_id")], k)
        best.select(F.col("rank").cast("int").alias("rank"), "business_id", "n_reviews").write.mode("overwrite").parquet(ranking)

    events = feed_source.typed_events(feed_source.classify_deliveries(feed_stream(spark, feed_source_of(data_dir)).repartition("event_id")))
    query = (count_changes(events.where((F.col("op") == "upsert") & F.col("business_id").isNotNull())).writeStream.outputMode("update")
             .foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(RANKING).parquet(ranking)


def daily_business_reviews_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """New reviews per business and day. Events arriving more than 48 hours
    after their review time go to a late-events table; each review counts
    once, for its earliest on-time event."""
    root = root or _job_dirs(spark, "daily_reviews")
    state, late_path = f"{root}/state", f"{root}/late"
    _ensure_table(spark, late_path, feed_source.EVENT_SCHEMA)

    def on_time(events: DataFrame) -> DataFrame:
        e = events.where((F.col("op") == "upsert") & F.col("business_id").isNotNull()).withColumn("_rt", review_time())
        e = is_late(e.where(F.col("_rt").isNotNull()))
        late = e.where("_late").select(*feed_source.EVENT_SCHEMA.fieldNames()).dropDuplicates(["event_id"])
        _append_new(late, late_path, feed_source.EVENT_SCHEMA)
        return e.where(~F.col("_late")).drop("_rt", "_late")

    upsert_stream(spark, feed_source_of(data_dir), state, f"{root}/checkpoint", keep="earliest", select_events=on_time,
                  columns=("business_id", "stars", "date"))
    cur = current_reviews(spark, state, "earliest")
    # the day as written, which is UTC, whatever the session's time zone
    return cur.groupBy("business_id", F.substring("date", 1, 10).cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))


def hourly_arrivals(stream: DataFrame) -> DataFrame:
    """Events, rejects, deletes and upserts per arrival hour (UTC)."""
    c = feed_source.classify(stream)
    op = F.expr("try_variant_get(_v, '$.op', 'string')")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 3600) * 3600)
    return c.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_if(F.col("reason").isNull() & (op == "delete")).alias("n_deletes"),
        F.count_if(F.col("reason").isNull() & (F.coalesce(op, F.lit("upsert")) == "upsert")).alias("n_upserts"))


def feed_arrivals_hourly_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly feed monitor as a streaming aggregate: event ids are deduplicated
    in the state store, each batch rewrites the hourly table (complete mode)."""
    root = root or _job_dirs(spark, "arrivals_hourly")
    out = f"{root}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    stream = hourly_arrivals(feed_stream(spark, feed_source_of(data_dir)))
    query = (stream.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out).select("hour", "n_events", "n_rejected", "n_deletes", "n_upserts")


def feed_lateness_profile(feed: DataFrame) -> DataFrame:
    """How late parsed events arrive after their review time, in seven
    buckets (all present), with each bucket's share of parsed events."""
    events = feed_source.parse_feed(feed).withColumn("_rt", review_time())
    lag = (F.unix_micros("arrived_at") - F.unix_micros("_rt")) / 1e6
    hour, day = 3600, 86400
    bucket = (F.when(F.col("_rt").isNull(), "unknown").when(lag < 0, "negative").when(lag < hour, "<1h")
              .when(lag < day, "1h-1d").when(lag < 7 * day, "1d-7d").when(lag < 30 * day, "7d-30d").otherwise(">=30d"))
    counts = events.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    names = feed.sparkSession.createDataFrame(
        [(b,) for b in ["unknown", "negative", "<1h", "1h-1d", "1d-7d", "7d-30d", ">=30d"]], "bucket string")
    total = events.agg(F.count(F.lit(1))).scalar()
    joined = names.join(counts, "bucket", "left").select("bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_events"))
    return joined.select("bucket", "n_events", F.when(total > 0, F.col("n_events") / total).alias("share"))


def feed_lateness_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lateness_profile(tables.review_feed(spark, data_dir))


# --- equivalent SQL (DuckDB): the final state of each stream over the whole feed -------------

def _sql_const():
    from revmine.plans.quality import REVIEW_FEED_PARSE_SQL, REVIEW_FEED_UPSERT_SQL
    return REVIEW_FEED_PARSE_SQL, REVIEW_FEED_UPSERT_SQL


REVIEW_FEED_STREAM_INGEST_SQL, REVIEW_FEED_STREAM_UPSERT_SQL = _sql_const()

REVIEW_TIME_SQL = """CASE WHEN regexp_matches(substr(date, 1, 19), '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}$')
  THEN try_strptime(replace(substr(date, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""

BUSINESS_RATING_STREAM_SQL = f"""
WITH ev AS ({REVIEW_FEED_STREAM_INGEST_SQL}),
cur AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC, event_id DESC) = 1)
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars FROM cur
WHERE op = 'upsert' AND business_id IS NOT NULL GROUP BY business_id
"""

STREAMING_TOP_BUSINESSES_SQL = f"""
WITH ev AS ({REVIEW_FEED_STREAM_INGEST_SQL}),
first AS (SELECT * FROM ev WHERE op = 'upsert' AND business_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at, event_id) = 1),
c AS (SELECT business_id, count(*) AS n_reviews FROM first GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank, business_id, n_reviews
FROM c QUALIFY rank <= 10
"""

DAILY_BUSINESS_REVIEWS_STREAM_SQL = f"""
WITH ev AS ({REVIEW_FEED_STREAM_INGEST_SQL}),
t AS (SELECT *, {REVIEW_TIME_SQL} AS rt FROM ev WHERE op = 'upsert' AND business_id IS NOT NULL),
ok AS (SELECT * FROM t WHERE rt IS NOT NULL AND epoch_us(arrived_at) - epoch_us(rt) <= CAST(172800000000 AS BIGINT)
       QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at, event_id) = 1)
SELECT business_id, CAST(rt AS DATE) AS day, count(*) AS n_reviews, avg(stars) AS avg_stars FROM ok GROUP BY 1, 2
"""

FEED_ARRIVALS_HOURLY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM review_feed),
p AS (SELECT event_id, op FROM (""" + REVIEW_FEED_STREAM_INGEST_SQL + """))
SELECT date_trunc('hour', e.arrived_at) AS hour, count(*) AS n_events, count(*) FILTER (WHERE p.event_id IS NULL) AS n_rejected,
       count(*) FILTER (WHERE p.op = 'delete') AS n_deletes, count(*) FILTER (WHERE p.op = 'upsert') AS n_upserts
FROM e LEFT JOIN p USING (event_id) GROUP BY 1
"""

FEED_LATENESS_PROFILE_SQL = f"""
WITH ev AS ({REVIEW_FEED_STREAM_INGEST_SQL}),
t AS (SELECT (epoch_us(arrived_at) - epoch_us({REVIEW_TIME_SQL})) / 1e6 AS lag, {REVIEW_TIME_SQL} AS rt FROM ev),
b AS (SELECT CASE WHEN rt IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative' WHEN lag < 3600 THEN '<1h'
                  WHEN lag < 86400 THEN '1h-1d' WHEN lag < 7 * 86400 THEN '1d-7d' WHEN lag < 30 * 86400 THEN '7d-30d'
                  ELSE '>=30d' END AS bucket FROM t),
names AS (SELECT * FROM (VALUES ('unknown'), ('negative'), ('<1h'), ('1h-1d'), ('1d-7d'), ('7d-30d'), ('>=30d')) v(bucket))
SELECT names.bucket, count(b.bucket) AS n_events, count(b.bucket) / (SELECT count(*) FROM b) AS share
FROM names LEFT JOIN b USING (bucket) GROUP BY names.bucket
"""
