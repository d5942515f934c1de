"""URL filter that learns which page templates of a host to reject.

URLs of one host that differ only in an id or a page number come from the
same template.  Path segments with digits become wildcards, and so do the
children of any node with too many different ones.  Sibling templates whose
labelled shares of bad URLs do not differ significantly are merged.  A template
is rejected when its branch has bad URLs and their share, smoothed towards that
of the same template on other hosts, is above a threshold.  One without labels
on its host is judged by the other hosts, and one without labels anywhere joins
a branch beside it.  All of this runs on counts per template, never
on single URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import settled

WILDCARD = "*"
#: Levels of a path that are told apart; what lies deeper is one wildcard.
DEPTH = 12


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both NULL when none does.

    A rule such as ``("example.org/es/", "block")`` fits its host and all
    subdomains when the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def path_segments(path: Column, depth: int) -> Column:
    """The first ``depth`` segments, those with digits as wildcards, then one wildcard for any deeper rest."""
    parts = F.array_remove(F.split(path, "/"), "")
    head = F.transform(
        F.slice(parts, 1, depth), lambda s: F.when(s.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(s)
    )
    return F.when(F.size(parts) > depth, F.array_append(head, F.lit(WILDCARD * 2))).otherwise(head)


def generalise(templates: DataFrame, depth: int, max_children: int) -> DataFrame:
    """Add ``template``: the segments with a wildcard wherever a node has over ``max_children`` children.

    Works level by level from the host down, so two branches that meet in a
    wildcard share their subtree from there on.
    """
    out = templates.withColumn("template", F.col("segments"))
    deepest = templates.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(1, min(depth, deepest) + 1):
        parent = F.slice("template", 1, level - 1)
        child = F.get("template", F.lit(level - 1))
        nodes = out.filter(child.isNotNull()).select("host", parent.alias("parent"), child.alias("child")).distinct()
        wide = nodes.groupBy("host", "parent").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_children)
        wide = wide.select("host", "parent", F.lit(True).alias("wide"))
        merged = F.concat(
            parent, F.array(F.lit(WILDCARD)), F.expr(f"slice(template, {level + 1}, greatest(size(template), 1))")
        )
        out = out.withColumn("parent", parent).join(wide, ["host", "parent"], "left").withColumn(
            "template", F.when(F.col("wide") & child.isNotNull(), merged).otherwise(F.col("template"))
        ).drop("parent", "wide")
        if level % 3 == 0:
            out = settled(out)
    return out


def score_templates(
    urls: DataFrame, depth: int = DEPTH, max_children: int = 50, z: float = 1.96, strength: float = 10.0
) -> DataFrame:
    """Smoothed share of bad URLs per template.

    ``urls`` has ``host, segments, bad`` with ``bad`` TRUE, FALSE or NULL where
    unlabelled.  Sibling nodes of a host's tree are ordered by their share of
    bad URLs; two neighbours stay in one branch unless a two-proportion test
    tells them apart at ``z`` standard errors.  The share of a branch is smoothed
    towards the mean share of the same node on other hosts, each of which
    counts once however large it is.  That mean alone judges a template without
    labels on its host.  If no host has labels of it, it joins the least bad
    branch beside it, or beside its nearest ancestor that has labelled siblings.
    Without bad URLs in its evidence a template has a badness of 0, whatever
    the rest of its host is like.  Returns ``host, segments, template, badness``.
    """
    counts = settled(
        urls.groupBy("host", "segments").agg(
            F.count("bad").alias("labelled"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")
        )
    )
    mapped = settled(generalise(counts, depth, max_children))
    # The front page stands beside the sections, as a node with an empty name.
    own_node = F.when(F.size("template") > 0, F.col("template")).otherwise(F.array(F.lit("")))
    templates = settled(
        mapped.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("bad")).withColumn("node", own_node)
    )
    above = F.explode(F.expr("transform(sequence(1, size(node)), k -> slice(node, 1, k))"))
    nodes = templates.filter("n > 0").select("host", "n", "bad", above.alias("node"))
    labelled = nodes.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    labelled = labelled.withColumn("parent", F.expr("slice(node, 1, size(node) - 1)")).withColumn("share", F.col("bad") / F.col("n"))

    siblings = Window.partitionBy("host", "parent").orderBy("share", "node")
    before_n, before_bad = F.lag("n").over(siblings), F.lag("bad").over(siblings)
    pooled = (F.col("bad") + before_bad + 1) / (F.col("n") + before_n + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / before_n))
    apart = F.coalesce((F.col("share") - before_bad / before_n) > z * error, F.lit(False))
    labelled = settled(
        labelled.withColumn("apart", apart.cast("int")).withColumn(
            "branch", F.sum("apart").over(siblings.rowsBetween(Window.unboundedPreceding, 0))
        )
    )
    branches = settled(
        labelled.groupBy("host", "parent", "branch").agg(F.sum("n").alias("branch_n"), F.sum("bad").alias("branch_bad"))
    )
    own = labelled.join(branches, ["host", "parent", "branch"]).select("host", "node", "branch_n", "branch_bad")
    parents = F.explode(F.expr("transform(sequence(0, size(node) - 1), k -> slice(node, 1, k))"))
    joined = (
        templates.filter("n = 0").select("host", "node", parents.alias("parent"))
        .join(branches.filter("branch = 0"), ["host", "parent"])
        .groupBy("host", "node").agg(F.max(F.struct(F.size("parent").alias("level"), "branch_n", "branch_bad")).alias("nearest"))
        .select("host", "node", "nearest.branch_n", "nearest.branch_bad")
    )
    # A node with labels below it but none of its own is judged by those.
    evidence = own.withColumn("rank", F.lit(1)).unionByName(joined.withColumn("rank", F.lit(0)))
    evidence = evidence.groupBy("host", "node").agg(F.max(F.struct("rank", "branch_n", "branch_bad")).alias("best"))
    evidence = evidence.select("host", "node", (F.col("best.rank") == 1).alias("own"), "best.branch_n", "best.branch_bad")
    own_share = labelled.select("host", "node", "share")
    everywhere = settled(labelled.groupBy("node").agg(F.count(F.lit(1)).alias("hosts"), F.sum("share").alias("shares")))

    hosts = templates.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    n_all, bad_all = templates.agg(F.sum("n"), F.sum("bad")).first()
    overall = (bad_all or 0) / n_all if n_all else 0.0
    host_share = (F.col("host_bad") + strength * overall) / (F.col("host_n") + strength)
    others = F.coalesce("hosts", F.lit(0)) - F.col("share").isNotNull().cast("int")
    other_shares = F.coalesce("shares", F.lit(0.0)) - F.coalesce("share", F.lit(0.0))
    elsewhere = (other_shares + overall) / (others + 1)  # as if one more host had the share of all URLs
    prior = F.when(others > 0, elsewhere).otherwise(host_share)
    smoothed = (F.col("branch_bad") + strength * prior) / (F.col("branch_n") + strength)
    by_others = ~F.coalesce("own", F.lit(False)) & (others > 0)
    badness = F.when(by_others, F.when(other_shares > 0, elsewhere)).when(F.col("branch_bad") > 0, smoothed)
    scored = (
        templates.select("host", "template", "node")
        .join(evidence, ["host", "node"], "left")
        .join(own_share, ["host", "node"], "left")
        .join(everywhere, "node", "left")
        .join(hosts, "host")
        .select("host", "template", F.coalesce(badness, F.lit(0.0)).alias("badness"))
    )
    return settled(mapped.select("host", "segments", "template").join(scored, ["host", "template"]))


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
    threshold: float = 0.5, depth: int = DEPTH, max_children: int = 50,
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, template, badness``.

    A matching rule decides.  The URLs that rules decide are also the labelled
    examples from which every other URL's template is judged: ``block`` when
    its smoothed share of blocked URLs is above ``threshold``, else ``allow``.
    A NULL url, or one without ``://``, has an empty host and path and is
    judged like any other; repeated rows are judged alike.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, decided = match_rules(F.col("host"), F.col("path"), rules)
    urls = urls.select(
        "*", rule.alias("rule"), decided.alias("decided"), path_segments(F.col("path"), depth).alias("segments")
    )
    scores = score_templates(
        urls.select("host", "segments", (F.col("decided") == "block").alias("bad")), depth, max_children
    )
    learned = F.when(F.col("badness") > threshold, "block").otherwise("allow")
    return urls.join(scores, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "badness",
    )
