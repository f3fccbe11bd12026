"""URL rules by a sorted sweep over canonical keys.

A rule has a host and a path and holds for every URL on that host or a
subdomain whose path begins with the rule's; the longest rule decides. With its labels
reversed (``net.example.``), a rule's host is the beginning of all hosts that it covers,
so these form an interval of sorted keys, and the intervals of two rules are either nested
or apart. Hosts of URLs and rules are sorted together, and the sweep carries along the stack
of rule hosts that were open where the last rule began: every one that covers a host is in it.
The paths on each rule host are swept in the same way.

Only DataFrame functions are used. Each pair of host and path is judged once, and the hosts of a
top-level domain, as well as the paths of a host, are dealt over several groups, each with all
rules there, so nothing very common ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules that cover its own key, the outermost first.

    Rules are distinct by host and path; of contradicting ones, ``block`` holds.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    inner = rules.select("host", F.col("path").alias("inner"), F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"))
    inner = inner.select("host", "inner", F.expr("substring(inner, 1, n)").alias("path"))
    stack = F.array_sort(F.collect_list(F.struct(F.length("path").alias("n"), "path", "verdict")))
    return inner.join(rules, ["host", "path"]).groupBy("host", "inner").agg(stack.alias("stack")).withColumnRenamed("inner", "path")


def open_at(events: DataFrame, place: list[str], stack: str) -> DataFrame:
    """Sweep through each ``place`` by ``key``: every row gets the stack of the last rule before it as ``open``."""
    sweep = Window.partitionBy(*place).orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("open", F.last(stack, ignorenulls=True).over(sweep)).where("kind = 1")


def covering_hosts(hosts: DataFrame, rule_hosts: DataFrame, groups: int) -> DataFrame:
    """Pairs (host, rule_host) of each host and the rule hosts whose interval holds it."""
    def keyed(rows: DataFrame, part: Column, kind: int, stack: Column) -> DataFrame:
        top = F.element_at(F.split("host", r"\."), -1)
        return rows.select(top.alias("top"), part.alias("part"), F.concat(reversed_host(F.col("host")), F.lit(".")).alias("key"), F.lit(kind).alias("kind"), "host", stack.alias("stack"))

    labels = F.split("host", r"\.")
    outer = rule_hosts.select("host", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n")).withColumn("outer", F.array_join(F.slice(labels, -F.col("n"), F.col("n")), "."))
    stacks = outer.join(rule_hosts.withColumnRenamed("host", "outer"), "outer").groupBy("host").agg(F.collect_set("outer").alias("hosts"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    events = keyed(hosts, F.pmod(F.xxhash64("host"), F.lit(groups)).cast("int"), 1, F.lit(None).cast("array<string>"))
    swept = open_at(events.unionByName(keyed(stacks, every_part, 0, F.col("hosts"))), ["top", "part"], "stack")
    covers = F.filter("open", lambda h: F.startswith(F.col("key"), F.concat(reversed_host(h), F.lit("."))))
    return swept.select("host", F.explode(covers).alias("rule_host"))


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow", groups: int = 16) -> DataFrame:
    """``urls`` (host, path, more columns) with ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict. The longest rule is the one with most
    characters in host and path together, then in the host. Where no rule holds,
    ``rule`` is null and the verdict is ``otherwise``.
    """
    stacks = rule_stacks(rules)
    different = urls.select("host", "path").distinct()
    covered = covering_hosts(different.select("host").distinct(), stacks.select("host").distinct(), groups)
    looked_up = different.join(covered, "host")

    empty = F.lit(None)
    events = looked_up.select(
        reversed_host(F.col("rule_host")).alias("tree"), F.pmod(F.xxhash64("host", "path"), F.lit(groups)).cast("int").alias("part"),
        F.col("path").alias("key"), F.lit(1).alias("kind"), "rule_host", "host", empty.cast(stacks.schema["stack"].dataType).alias("stack"),
    ).unionByName(stacks.select(
        reversed_host(F.col("host")).alias("tree"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
        F.col("path").alias("key"), F.lit(0).alias("kind"), F.col("host").alias("rule_host"), empty.cast("string").alias("host"), "stack"))
    swept = open_at(events, ["tree", "part"], "stack")
    inmost = F.try_element_at(F.filter("open", lambda rule: F.startswith(F.col("key"), rule.path)), F.lit(-1))
    covered = swept.select("host", F.col("key").alias("path"), "rule_host", inmost.alias("found")).where("found is not null")
    size = F.struct(F.length("rule_host") + F.col("found.n"), F.length("rule_host"))
    judged = covered.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("rule_host", "found.path").alias("rule"), "found.verdict"), size).alias("found"))
    # the URL's own columns stay together, whatever they are called
    pages = urls.select("host", "path", F.struct(*(urls[c] for c in urls.columns)).alias("page")).join(judged, ["host", "path"], "left")
    verdict = [F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")]
    return pages.select(*(F.col("page")[c].alias(c) for c in urls.columns), *verdict)
