"""Path templates against a plain version, and verdicts from part of the pages. All addresses are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from loanbook.llm import urls


def addresses(n, seed=2):
    draw = random.Random(seed)
    hosts = [f"h{i}.{end}" for i in range(60) for end in ("com", "net", "org")]
    weights = [1 / (i + 1) for i in range(len(hosts))]
    for i in range(n):
        host = draw.choices(hosts, weights)[0]
        section = draw.choices(["en", "de", "fr", "shop"], [6, 2, 1, 1])[0]
        tail = draw.choice([f"{i}", f"{i}/", f"a{i}/comments", f"x/{i}/y/z/{draw.randrange(3)}/{i}"])
        yield i, f"http://{host}/{section}/{tail}"


def test_templates_equal_the_plain_version(spark):
    table = spark.createDataFrame([*addresses(1500), (-1, None), (-2, "http://h1.com"), (-3, "http://h1.com//")], "page_id long, url string")
    host, path = urls.host_and_path(F.col("url"))
    pages = table.select(host.alias("host"), path.alias("path")).groupBy("host", "path").agg(F.count("*").alias("pages"))
    rows = [tuple(r) for r in pages.collect()]
    own, everywhere = Counter(), Counter()
    split = lambda path: path.removeprefix("/").split("/")
    for host, path, n in rows:
        for level, segment in enumerate(split(path)):
            for key in ((host, level), (host, level, segment)):
                own[key] += n
            for key in (level, (level, segment)):
                everywhere[key] += n
    share = lambda n, total: (n - 1) / max(1, total - 1)
    stays = lambda host, level, segment: (share(own[host, level, segment], own[host, level]) >= 0.05
                                          or share(everywhere[level, segment], everywhere[level]) >= 0.05)
    expected = {(host, path): "/" + "/".join(s if stays(host, i, s) else "*" for i, s in enumerate(split(path))) for host, path, _ in rows}
    got = {(r["host"], r["path"]): r["template"] for r in urls.path_templates(pages, 0.05).collect()}
    assert got == expected and "/en/*/comments" in got.values()


def test_half_of_the_pages_give_the_same_verdicts(spark):
    rules = [urls.Rule("allow", "com"), urls.Rule("block", "com", "/en/"), urls.Rule("block", "net", "/fr/"), urls.Rule("block", "net", "/en/")]
    table = spark.createDataFrame([(*r, "x", 0.5) for r in addresses(4000)], "page_id long, url string, host string, purity double")
    whole, half = (urls.judge_urls(t, rules).where("rule is null").select("page_id", F.col("verdict").alias(name))
                   for t, name in ((table, "whole"), (table.where("page_id % 2 = 0"), "half")))
    both = whole.join(half, "page_id").groupBy("whole", "half").count().collect()
    same = sum(r["count"] for r in both if r["whole"] == r["half"])
    assert same >= 0.95 * sum(r["count"] for r in both)
    assert {r["whole"] for r in both} == {"allow", "block"}
    assert urls.judge_urls(table.limit(0), rules).count() == 0
