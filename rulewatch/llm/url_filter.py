"""URL filtering with allow and block rules that propagate across a page's aliases."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.llm.joins import broadcast_if_small
from rulewatch.llm.web import (
    LOWER,
    UPPER,
    normalize_url,
    extract_alias_links,
    extract_host,
    extract_path,
    resolve_link,
)
from rulewatch.operators.components import connected_components
from rulewatch.operators.joins import lookup_join
from rulewatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(spark: SparkSession, rules: Iterable[str]) -> DataFrame:
    """The ``verdict``, ``host`` and ``path`` of a few rules that are written like ``block example.com/de/``."""
    rows = []
    for rule in rules:
        verdict, _, url_pattern = rule.partition(" ")
        host, slash, path = url_pattern.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"a rule is 'allow' or 'block', a space, a host and a path, not {rule!r}"
            )
        rows.append(F.struct(*map(F.lit, (verdict, host, slash + path))))
    rule_array = F.array(*rows).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    A rule matches its host and all subdomains by path prefix. The longest match sets the final
    verdict, with allow winning ties. URLs linked by canonical links, refresh tags or ``redirects``
    (``url``, ``target``), in either direction and even through uncrawled URLs, form one connected
    component. An unmatched page is blocked if a URL in its component is blocked and none is
    explicitly allowed; ``alias_rule`` names the inherited rule. All other pages are allowed.

    A null URL or one without ``://`` has an empty host and path and no aliases. Null HTML declares no
    aliases. Every row gets a verdict, including duplicates. Rules without a host or verdict are ignored.
    """
    rules = _prepare_rules(rules)
    components = materialize(
        connected_components(build_alias_edges(pages, redirects), task_rows=0)
    )
    nodes = components.select("component", *_host_and_path(F.col("node")))
    urls = pages.select(
        "page_id",
        *_host_and_path(F.col("url")),
        normalize_url(F.col("url")).alias("node"),
    )
    best_rules = materialize(
        find_best_rules(
            urls.select("host", "path").union(nodes.select("host", "path")), rules
        )
    )

    # ``allow`` sorts before ``block``, which gives it precedence.
    inherited_rule = F.min(F.struct("best.verdict", "best.rule")).alias("inherited")
    component_rules = (
        lookup_join(nodes, best_rules, ["host", "path"])
        .groupBy("component")
        .agg(inherited_rule)
    )
    alias_rules = lookup_join(components, component_rules, "component").drop(
        "component"
    )
    return lookup_join(
        lookup_join(urls, best_rules, ["host", "path"], "left"),
        alias_rules,
        "node",
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", "inherited.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("best").isNull(), F.col("inherited.rule")).alias("alias_rule"),
    )


def build_alias_edges(
    pages: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Build edges (``src``, ``dst``) between URLs declared as aliases of the same page."""
    links = pages.select(
        "url", F.explode(extract_alias_links(F.col("html"))).alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    url = F.col("url")
    return links.select(
        normalize_url(url).alias("src"), resolve_link(F.col("target"), url).alias("dst")
    ).dropna()


def find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``best`` rule for each distinct ``host`` and ``path`` that has a match.

    Host suffixes are the join key, so this scales to any number of rules.
    """
    max_labels = rules.agg(F.max(_count_host_labels("ending"))).first()[0] or 1
    suffix_lengths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    suffixes = F.transform(
        suffix_lengths,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    candidates = (
        urls.distinct().withColumn("ending", F.explode(suffixes)).join(rules, "ending")
    )
    sort_key = F.struct((-F.length("rule")).alias("shortness"), "verdict", "rule")
    matches = candidates.filter(F.col("path").startswith(F.col("prefix")))
    return matches.groupBy("host", "path").agg(F.min(sort_key).alias("best"))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    suffix = F.translate("host", UPPER, LOWER)
    prefix = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return broadcast_if_small(
        valid_rules.select(
            suffix.alias("ending"),
            prefix.alias("prefix"),
            F.concat(suffix, prefix).alias("rule"),
            "verdict",
        )
    )


def _host_and_path(url: Column) -> list[Column]:
    return [extract_host(url).alias("host"), extract_path(url).alias("path")]


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))
