"""Judges urls by rules for hosts and paths.

A host written backwards, ``net/example/www/``, begins with the key of every
domain it belongs to, so a rule for a domain covers an interval of the sorted
keys, and nested domains are nested intervals. Hosts and interval boundaries are
sorted together and swept once: each boundary carries the stack of rules that
are active from there on, and a host takes the stack of the last boundary before it.

Only distinct hosts take part in the sweep, so a host with a third of all urls is
one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.corpus import read
from revmine.session import materialize

#: Host, beginning of the path, and verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in rules]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-case host and the path as it stands; both empty without a ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _key(host: str) -> Column:
    """The host's labels backwards, each closed by a slash."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def boundaries(rules: DataFrame) -> DataFrame:
    """(key, stack): the rules that are active from ``key`` on, up to the next boundary."""
    own = rules.withColumn("key", _key("host")).groupBy("key").agg(F.collect_set(F.struct("host", "path", "verdict")).alias("rules"))
    labels = F.split(F.expr("rtrim('/', key)"), "/")
    domains = own.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "/"), F.lit("/")))).alias("above"))
    active = domains.join(own.select(F.col("key").alias("above"), "rules"), "above")
    opened = active.groupBy("key").agg(F.flatten(F.collect_list("rules")).alias("stack"))
    outside = own.select("key").join(active.where("above != key").groupBy("key").agg(F.flatten(F.collect_list("rules")).alias("stack")), "key", "left")
    # "0" follows "/": the first key after all that begin with the domain's
    closed = outside.select(F.expr("concat(substring(key, 1, length(key) - 1), '0')").alias("key"), F.coalesce("stack", F.expr("filter(array(struct('' AS host, '' AS path, '' AS verdict)), x -> false)")).alias("stack"))
    return opened.unionByName(closed)


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, stack) for each distinct host, by one sorted sweep over ranges of keys."""
    rows = hosts.select("host", _key("host").alias("key"), F.lit(1).alias("kind"))
    events = boundaries(rules).withColumn("kind", F.lit(0)).unionByName(rows, allowMissingColumns=True)
    swept = materialize(events.orderBy("key", "kind").withColumn("part", F.spark_partition_id()))
    order = Window.partitionBy("part").orderBy("key", "kind")
    # one row for each range: the stack that is still open at its end
    ends = swept.where("kind = 0").groupBy("part").agg(F.max_by("stack", "key").alias("end"))
    parts = swept.select("part").distinct().join(ends, "part", "left")
    carried = parts.select("part", F.last("end", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    known = swept.withColumn("stack", F.last("stack", ignorenulls=True).over(order)).where("kind = 1")
    return known.join(carried, "part").select("host", F.coalesce("stack", "carried").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per page: page_id, host, path, ``rule`` (null if none fits) and ``verdict``.

    A rule fits its host and all subdomains if the path begins with the rule's; of several the longest
    wins. Without a rule the verdict is ``otherwise``. A null url, or one without ``://``, has an empty
    host and path. Repeated rows are judged each; other columns are ignored.
    """
    host, path = host_and_path()
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    stacks = active_rules(urls.select("host").distinct(), rules)
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(F.concat(r["host"], r["path"])).alias("n"), F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict"))))
    return urls.join(stacks, "host").withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read(spark, data_dir, "pages"), rule_table(spark))
