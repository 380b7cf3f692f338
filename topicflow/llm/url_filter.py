"""Judging web addresses by rules and by a tree of path templates learned per host."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import named
from topicflow.session import checkpointed


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule is ``(verdict, host/path)``.  It fits its host and all subdomains
    if the path starts with the rule's.  Of equally long ones the first wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for say, text in sorted(rules, key=lambda r: -len(r[1]))[::-1]:
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, say).otherwise(verdict)
    return rule, verdict


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    bad: Column,
    id_col: str = "page_id",
    url_col: str = "url",
    limit: float = 0.5,
    smoothing: float = 10.0,
    least_known: int = 10,
    difference: float = 2.0,
) -> DataFrame:
    """Whether to take each page, by its address alone.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (the longest of
    ``rules`` that fits, else null), ``template``, ``purity`` and ``verdict``
    (``allow`` or ``block``: the rule's, else the template's).

    ``bad`` is 1 for pages known to be bad, 0 for good ones and null for the
    rest.  Digits in a path segment become ``#``.  Then the tree of each host
    is walked from its root, down to the last segment.  A branch stays apart only if at least
    ``least_known`` of its pages are known and its part of bad pages is over
    ``difference`` standard errors from its parent's, however large the host
    is.  All others merge into the wildcard ``*``.  A template's purity is its
    part of good pages, drawn towards that of all pages as if by ``smoothing``
    pages more; templates of a purity below ``limit`` are blocked.

    Null addresses have an empty host and path.  Repeated rows are judged
    alike.  An empty table gives an empty result; other columns are only read
    by ``bad``.
    """
    rows = pages.select(named(id_col).alias("page_id"), host_of(named(url_col)).alias("host"), path_of(named(url_col)).alias("path"), bad.cast("double").alias("bad"))
    rows = rows.withColumn("parts", F.filter(F.split(F.regexp_replace("path", r"\d+", "#"), "/"), lambda x: x != ""))
    # Addresses of one shape are one row from here on.
    shapes = checkpointed(rows.groupBy("host", "parts").agg(F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad")))
    branch, settled, depth = shapes.withColumn("kept", F.lit("")), [], 0
    while True:
        parents = branch.groupBy("host", "kept").agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
        branch = checkpointed(branch.join(parents, ["host", "kept"]))
        # Below a node with too few known pages no branch can stay apart, so the rest of the path is all wildcards.
        left = F.greatest(F.size("parts") - depth, F.lit(0))
        ends = (left == 0) | (F.col("all_known") < least_known)
        settled.append(branch.where(ends).select("host", "parts", "known", "bad", F.concat("kept", F.repeat(F.lit("/*"), left)).alias("kept")))
        branch = branch.where(~ends).withColumn("step", F.get("parts", F.lit(depth)))
        if branch.isEmpty():
            break
        steps = branch.groupBy("host", "kept", "step").agg(
            F.sum("known").alias("n"), F.sum("bad").alias("n_bad"), ((F.first("all_bad") + 1) / (F.first("all_known") + 2)).alias("rate")
        )
        apart = F.abs(F.col("n_bad") - F.col("n") * F.col("rate")) > difference * F.sqrt(F.greatest("n", F.lit(1)) * F.col("rate") * (1 - F.col("rate")))
        names = steps.select("host", "kept", "step", F.when(apart & (F.col("n") >= least_known), F.col("step")).otherwise("*").alias("name"))
        branch = branch.join(names, ["host", "kept", "step"]).select("host", "parts", "known", "bad", F.concat_ws("/", "kept", "name").alias("kept"))
        depth += 1
    tree = reduce(DataFrame.union, settled)
    overall = shapes.agg(F.coalesce(F.sum("bad") / F.sum("known"), F.lit(0.0))).first()[0] or 0.0
    templates = tree.groupBy("host", "kept").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad")).select(
        "host", "kept", (1 - (F.col("bad") + smoothing * overall) / (F.col("known") + smoothing)).alias("purity")
    )
    judged = tree.select("host", "parts", "kept").join(templates, ["host", "kept"]).select(
        "host", "parts", F.concat("host", F.when(F.col("kept") == "", "/").otherwise(F.col("kept"))).alias("template"), "purity"
    )
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return rows.join(judged, ["host", "parts"]).select(
        "page_id", "host", "path", rule.alias("rule"), "template", "purity",
        F.coalesce(verdict, F.when(F.col("purity") < limit, "block").otherwise("allow")).alias("verdict"),
    )
