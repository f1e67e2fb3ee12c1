"""Judge page addresses by listed rules and, where none fits, by a tree of path templates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.common import broadcast_if_small, checkpoint


class Rule(NamedTuple):
    action: str  # allow or block
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a NULL or an address without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` (or a domain above it) and ``path``; else NULL."""
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.action).alias("action"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, min_share: float) -> DataFrame:
    """Add the template of each distinct path of ``paths`` (host, path, pages): variable segments become wildcards.

    A segment stays if at least ``min_share`` of the other pages have it at the same place, on its
    own host or on all of them.  This share does not depend on the number of pages, and a host
    with few pages takes over what is usual elsewhere.
    """
    rows = paths.select("host", "path", "pages", F.posexplode(F.split(F.regexp_replace("path", "^/", ""), "/")).alias("level", "segment"))
    own = checkpoint(rows.groupBy("host", "level", "segment").agg(F.sum("pages").alias("n")))
    on_host = own.groupBy("host", "level").agg(F.sum("n").alias("host_total"))
    everywhere = own.groupBy("level", "segment").agg(F.sum("n").alias("all"))
    in_total = own.groupBy("level").agg(F.sum("n").alias("total"))
    share = lambda n, total: (F.col(n) - 1) / F.greatest(F.col(total) - 1, F.lit(1))
    usual = checkpoint(everywhere.join(in_total, "level").where(share("all", "total") >= min_share).select("level", "segment", F.lit(True).alias("usual")))
    fixed = checkpoint(own.join(broadcast_if_small(checkpoint(on_host)), ["host", "level"]).join(broadcast_if_small(usual), ["level", "segment"], "left")
                       .where((share("n", "host_total") >= min_share) | F.col("usual")).select("host", "level", "segment", F.lit(True).alias("fixed")))
    part = F.struct("level", F.when(F.col("fixed"), F.col("segment")).otherwise("*").alias("name"))
    return (rows.join(broadcast_if_small(fixed), ["host", "level", "segment"], "left").groupBy("host", "path")
            .agg(F.concat(F.lit("/"), F.array_join(F.sort_array(F.collect_list(part))["name"], "/")).alias("template")))


def judge_urls(pages: DataFrame, rules: list[Rule], reject_purity: float = 0.9, strength: float = 5.0, min_share: float = 0.05) -> DataFrame:
    """Allow or block the address of every row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Addresses that rules decide are also the labels for
    all others: paths become templates per host (``path_templates``), which form a tree.  Branches
    of one parent are merged if their share of blocked labels is within two standard errors, for
    their number of labels, of the share of all of them.  The share of a branch is smoothed with
    ``strength`` labels' worth of the same template's share on all hosts, and that with the
    share overall.  A template is rejected when the smoothed share reaches ``reject_purity``.

    Returns a row per input row: page_id, host, path, rule (NULL if none fits), verdict, template
    and purity.  Repeated rows are judged alike; without any label every address is allowed;
    other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = checkpoint(pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", host.alias("host"), path.alias("path"))
                      .withColumn("found", matching_rule(rules)).select("page_id", "host", "path", "found.rule", "found.action"))
    counts = [F.count("*").alias("pages"), F.count_if(F.col("action") == "block").alias("blocked"), F.count("action").alias("labelled")]
    paths = checkpoint(rows.groupBy("host", "path").agg(*counts))
    paths = checkpoint(paths.join(path_templates(paths, min_share), ["host", "path"]))

    leaves = checkpoint(paths.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")))
    overall = leaves.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n")).first()
    base = (overall["b"] or 0) / max(1, overall["n"] or 0)
    smoothed = lambda b, n, prior: (b + strength * prior) / (n + strength)
    usual = leaves.groupBy("template").agg(smoothed(F.sum("blocked"), F.sum("labelled"), F.lit(base)).alias("usual")).repartition("usual")
    # A place keeps at most 1 / min_share segments of its own and as many usual ones, so a parent has few branches.
    siblings = Window.partitionBy("host", "parent")
    together = smoothed(F.sum("blocked").over(siblings), F.sum("labelled").over(siblings), F.lit(base))
    error = F.sqrt(F.col("together") * (1 - F.col("together")) / F.nullif(F.col("labelled"), F.lit(0)))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.nullif(F.col("labelled"), F.lit(0)) - F.col("together")) <= 2 * error)
    pooled = lambda name: F.when(F.col("alike"), F.sum(F.when(F.col("alike"), F.col(name))).over(siblings)).otherwise(F.col(name))
    branches = (leaves.withColumn("parent", F.regexp_replace("template", "/[^/]*$", "")).withColumn("together", together)
                .withColumn("alike", F.coalesce(alike, F.lit(False)))
                .select("host", "template", pooled("blocked").alias("b"), pooled("labelled").alias("n")))
    judged = checkpoint(branches.join(usual, "template").select("host", "template", smoothed(F.col("b"), F.col("n"), F.col("usual")).alias("purity")))
    judged = checkpoint(paths.select("host", "path", "template").join(broadcast_if_small(judged), ["host", "template"]))
    return rows.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("action", F.when(F.col("purity") >= reject_purity, "block").otherwise("allow")).alias("verdict"), "template", "purity")
