"""Connected components in few rounds, and text rules on hand-worked values made up for the tests."""

from revmine.functions import fold_case
from revmine.operators import components
from revmine.operators.components import connected_components
from revmine.session import materialize
from revmine.sources import tables
from revmine.sources.pairs import pair_line_rejects, parse_pair_lines


def test_a_long_chain_is_one_group(spark):
    order = [(i * 37) % 200 for i in range(200)]
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (501, 502), (7, 7), (None, 3)], "src long, dst long")
    found = dict(connected_components(links).collect())
    assert {found[i] for i in range(200)} == {0}
    assert {found[i] for i in (500, 501, 502)} == {500}
    assert len(found) == 203


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_rounds_over_few_links_take_one_task(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "materialize", lambda df: rounds.append(materialize(df)) or rounds[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
        assert {r.component for r in connected_components(links).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {df.rdd.getNumPartitions() for df in rounds[1:]} == {1}


def test_case_never_matters(spark):
    words = spark.createDataFrame([("Großstadt",), ("GROSSSTADT",), ("grossstadt",)], "w string")
    assert words.select(fold_case("w")).distinct().count() == 1


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", 1, "u1,b1\r"), ("f", 2, "u2,b2\r\r"), ("f", 3, '"a,b"')], tables.PAIR_LINES)
    assert {r.line_no: r.business_id for r in parse_pair_lines(lines).collect() if r.line_no == 1} == {1: "b1"}
    assert {r.line_no: r.cause for r in pair_line_rejects(lines).collect()}[3] == "too_few_fields"
