"""The corpus pipeline on a small corpus made up for the test, insults and test items included."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from revmine.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    numbers = random.Random(seed)
    return ["".join(numbers.choices("abcdefgh", k=4)) for _ in range(n)]


def test_each_stage_takes_out_its_own(spark, scratch):
    notice = "All rights reserved by the town library"
    item = words(40, 1)
    texts = {i: " ".join(words(60 + i % 50, 100 + i)) for i in range(150)}
    clean = dict(texts)
    texts |= {i: f"{text}\n{notice}" for i, text in texts.items() if i % 3 == 0}
    toxic = {200 + i: " ".join([*words(40, 400 + i), "you zorgish blatherer", *words(20, 500 + i)]) for i in range(60)}
    copies = {300 + i: clean[7] + (f" {i}" if i % 2 else "") for i in range(5)}
    leaks = {400: " ".join([*words(20, 2), *item, *words(20, 3)])}
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t)) for i, t in (texts | toxic | copies | leaks).items()]
    rows += [(500, None, None, None, None), (501, "", "en", "a", 0), (None, " ".join(words(50, 4)), "en", "b", 249), rows[1]]
    spark.createDataFrame(rows, SCHEMA).withColumn("_hash", F.lit("clash")).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([*((i, int(i in toxic)) for i in (*texts, *toxic)), (7, None), (None, 1)], "doc_id long, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    kept, inputs = spark.read.parquet(os.path.join(scratch, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, scratch).collect(), SCHEMA)
        inputs.append({r.doc_id: r.text for r in kept.collect()})
    assert not inputs[0].keys() & toxic.keys() and inputs[0].keys() == {*texts, *copies, *leaks, 500, 501, None}
    assert all(inputs[1][i] == text for i, text in clean.items())
    assert inputs[2].keys() == {*texts, *leaks, 500, 501, None}
    assert inputs[3].keys() == {*texts, 500, 501, None}

    corpus = corpus_pipeline.run(spark, scratch)
    found = Counter(r.doc_id for r in corpus.select("doc_id").collect())
    assert found == Counter({r.doc_id: r.copies for r in mixing.mix(kept).collect() if r.copies})
    assert all(r.text == inputs[3][r.doc_id] for r in corpus.collect())
