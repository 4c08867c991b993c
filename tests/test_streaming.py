"""Streaming jobs give the batch answer whatever the batch cuts, restarts or replays.
All feed rows here are made up for the tests."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from revmine.sources import feed as feed_source
from revmine.sources import tables
from revmine.streaming import feed as streams
from tests.helpers import rows


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


def _event(eid, minute, payload):
    at = datetime.datetime(2021, 6, 1, 12, 0, 0) + datetime.timedelta(minutes=minute)
    return (eid, at, payload if isinstance(payload, str) else json.dumps(payload))


EVENTS = [
    _event(1, 0, {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "date": "2021-06-01 10:00:00"}),
    _event(2, 5, {"review_id": "r2", "user_id": "u2", "business_id": "b1", "stars": "5", "date": "2021-06-01 11:00:00"}),
    _event(3, 9, "{not json"),
    _event(4, 30, {"review_id": "r1", "user_id": "u1", "business_id": "b2", "stars": 2, "date": "2021-06-02 10:00:00"}),
    _event(5, 20, {"op": "delete", "review_id": "r2", "date": "2021-06-03 00:00:00"}),
    _event(6, 1, {"review_id": "r3", "business_id": "b2", "stars": 3.5, "date": "2021-05-01T10:00:00Z"}),
    _event(7, 2, {"op": "merge", "review_id": "r9"}),
    _event(8, 3, "  "),
    _event(9, 4, {"review_id": "", "stars": 1}),
]


def write_feed_files(spark, folder, parts):
    """Write the events as several Parquet files (one micro-batch each)."""
    for i, chunk in enumerate(parts):
        spark.createDataFrame(chunk, tables.REVIEW_FEED).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "part*")


def test_ingest_matches_batch_parse_across_batches_and_restarts(spark, scratch):
    # batch 3 redelivers event 1 and carries an older event than batch 2
    parts = [EVENTS[:3], EVENTS[3:6], EVENTS[6:] + [EVENTS[0]]]
    source = write_feed_files(spark, os.path.join(scratch, "feed"), parts)
    events, rejects, ckpt = (os.path.join(scratch, n) for n in ("events", "rejects", "ckpt"))
    streams.ingest_feed(spark, source, events, rejects, ckpt)
    streams.ingest_feed(spark, source, events, rejects, ckpt)  # restart: nothing new, nothing twice
    every = spark.createDataFrame(EVENTS, tables.REVIEW_FEED)
    got = spark.read.schema(feed_source.EVENT_SCHEMA).parquet(events)
    assert rows(got) == rows(feed_source.parse_feed(every))
    reasons = {r.event_id: r.reason for r in spark.read.parquet(rejects).collect()}
    assert reasons == {3: "malformed", 7: "bad_op", 8: "empty", 9: "missing_review_id"}


def test_keyed_merge_is_order_free_and_idempotent(spark, scratch):
    table = os.path.join(scratch, "state")
    streams.init_state(None, table, spark)
    parsed = feed_source.parse_feed(spark.createDataFrame(EVENTS, tables.REVIEW_FEED))
    newer = parsed.where(F.col("event_id").isin(4, 5))
    older = parsed.where(~F.col("event_id").isin(4, 5))
    streams.merge_versions(spark, table, newer)
    streams.merge_versions(spark, table, older)  # arrives later but is older: must not win
    streams.merge_versions(spark, table, older)  # replay
    got = {r.review_id: r.business_id for r in streams.current_reviews(spark, table).collect()}
    assert got == {"r1": "b2", "r3": "b2"}


def test_review_time_and_lateness():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("2021-06-01T10:00:00Z",), ("2021-06-01 10:00:00",), ("junk",), (None,)], "date string")
    got = [r[0] for r in df.select(F.unix_seconds(streams.review_time())).collect()]
    assert got == [1622541600, 1622541600, None, None]


def test_upsert_goes_on_after_a_stop_and_replays_change_nothing(spark, scratch):
    folder = os.path.join(scratch, "feed")
    source = write_feed_files(spark, folder, [EVENTS[:3]])
    table, checkpoint = os.path.join(scratch, "reviews"), os.path.join(scratch, "ckpt")
    base = spark.createDataFrame([("r1", "old"), ("r8", "b8")], "review_id string, business_id string")
    for column, kind in (("user_id", "string"), ("stars", "double"), ("useful", "long"), ("funny", "long"), ("cool", "long"), ("text", "string"), ("date", "string")):
        base = base.withColumn(column, F.lit(None).cast(kind))
    streams.upsert_stream(spark, source, table, checkpoint, base=base)
    spark.createDataFrame(EVENTS[3:], tables.REVIEW_FEED).coalesce(1).write.parquet(os.path.join(folder, "part1"))
    streams.upsert_stream(spark, source, table, checkpoint, base=base)
    streams.upsert_stream(spark, source, table, os.path.join(scratch, "lost-checkpoint"), base=base)
    got = {r.review_id: r.business_id for r in streams.current_reviews(spark, table).collect()}
    assert got == {"r1": "b2", "r3": "b2", "r8": "b8"}


def test_top_businesses_follow_earlier_events_that_arrive_later(spark, scratch):
    def review(eid, minute, review_id, business_id, **more):
        return _event(eid, minute, {"review_id": review_id, "business_id": business_id, **more})

    feed, root = os.path.join(scratch, "review_feed.parquet"), os.path.join(scratch, "run")

    def deliver(*events):
        spark.createDataFrame(list(events), tables.REVIEW_FEED).coalesce(1).write.mode("append").parquet(feed)
        return [tuple(r) for r in streams.streaming_top_businesses_job(spark, scratch, k=2, root=root).orderBy("rank").collect()]

    first = [review(1, 50, "r1", "a"), review(2, 51, "r2", "a"), review(3, 52, "r3", "b"), review(4, 53, "r4", None), review(5, 1, "r5", "b", op="delete")]
    assert deliver(*first) == [(1, "a", 2), (2, "b", 1)]
    # r1 was written for b first, r3 changes later; event 2 is delivered again; a tie in time goes to the lower event id
    assert deliver(review(6, 10, "r1", "b"), review(7, 99, "r3", "c"), first[1]) == [(1, "b", 2), (2, "a", 1)]
    assert deliver(review(0, 51, "r2", "c"), _event(8, 1, "{not json")) == [(1, "b", 2), (2, "c", 1)]
    assert [tuple(r) for r in streams.streaming_top_businesses_job(spark, scratch, k=2, root=root).collect()] == [(1, "b", 2), (2, "c", 1)]


def test_many_small_files_make_one_batch(spark, scratch, monkeypatch):
    source = write_feed_files(spark, os.path.join(scratch, "feed"), [[e] for e in EVENTS[:4]])

    def batches(name):
        sizes = []
        streams._run(streams.feed_stream(spark, source), lambda batch, i: sizes.append(batch.count()), os.path.join(scratch, name))
        return sizes

    assert batches("one-each") == [1, 1, 1, 1]
    monkeypatch.undo()
    assert batches("together") == [4]


def test_payloads_are_parsed_once(spark):
    events = feed_source.parse_feed(spark.createDataFrame(EVENTS, tables.REVIEW_FEED))
    assert events._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_payloads_are_judged_without_patterns_or_whole_schemas(spark):
    made = [_event(1, 0, ' \t{"review_id": "r"}\r\n'), _event(2, 0, ' ["review_id"]'), _event(3, 0, '"{"'), _event(4, 0, "null"), _event(5, 0, "{} {}")]
    judged = feed_source.classify(spark.createDataFrame(made, tables.REVIEW_FEED))
    assert {r.event_id: r.reason for r in judged.collect()} == {1: None, 2: "not_object", 3: "not_object", 4: "not_object", 5: "malformed"}
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "schemaOfVariant(_v" not in plan


@pytest.mark.parametrize("job, used", [(streams.business_rating_stream_job, {"business_id", "stars"}),
                                       (streams.daily_business_reviews_stream_job, {"business_id", "stars", "date"})])
def test_stream_tables_hold_only_the_columns_that_count(spark, scratch, job, used):
    made = {"review_id": "r", "user_id": "u", "business_id": "b", "stars": 3, "useful": 1, "funny": 1, "cool": 1, "text": "t", "date": "2021-06-01 10:00:00"}
    spark.createDataFrame([_event(1, 0, made), _event(1, 0, made)], tables.REVIEW_FEED).coalesce(1).write.parquet(f"{scratch}/review_feed.parquet")
    assert [(r.business_id, r.n_reviews, r.avg_stars) for r in job(spark, scratch, root=f"{scratch}/run").collect()] == [("b", 1, 3.0)]
    state = spark.read.schema(streams.STATE_SCHEMA).parquet(f"{scratch}/run/state").first().asDict()
    assert {c for c in streams.REVIEW_COLUMNS if state[c] is not None} == {"review_id", *used}


def test_changes_of_counts_are_found_without_a_call_per_review(spark):
    changes = streams.count_changes(feed_source.parse_feed(spark.createDataFrame(EVENTS[:2], tables.REVIEW_FEED)))
    assert "InPandas" not in changes._jdf.queryExecution().optimizedPlan().toString()
    assert rows(changes) == [("b1", 1), ("b1", 1)]
