"""URL filtering that propagates blocks to page aliases through redirects and canonical links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.corpus import working_tables
from cohortkit.llm.expressions import ascii_lower, let
from cohortkit.operators.graphs import connected_components
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

# Capture groups: host, path and query.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HTML_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
# (tag pattern, target URL pattern) pairs for canonical links and meta refresh tags.
_ALIAS_TAGS = (
    (
        r"""<(?i)link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>""",
        r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)""",
    ),
    (
        r"""<(?i)meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>""",
        r"""(?i)[;,\s]url\s*=\s*["']?([^"'\s>]+)""",
    ),
)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Label each page as allowed or blocked according to the URL rules.

    Returns `page_id`, `host`, `path`, the matching `rule`, `verdict` and `blocked_alias`.

    A rule matches by path prefix on its host and all subdomains. The longest matching rule applies,
    with ties resolved in favour of allow. A page with no matching rule is allowed unless it is an
    alias of a blocked URL; `blocked_alias` is then the lexicographically smallest such URL.

    URLs are aliases if a chain of `redirects` (`url`, `target`), canonical links or refresh tags in
    `html` connects them, ignoring direction, scheme and fragment. An explicit allow takes
    precedence: such a URL neither inherits nor propagates a block.

    Every row is evaluated, including duplicates and rows with a null id. A URL that is null or
    lacks `://` has an empty host and path, no aliases, and is allowed. A null `html` has no links.
    A rule without a host is ignored, one without a path matches every path, and any action other
    than allow is treated as block.
    """
    with working_tables(pages.sparkSession) as store:
        rules = store(_rules_by_host(rules))
        page_links = store(
            pages.select("page_id", "url", _extract_alias_links().alias("links"))
        )
        links = page_links.select("url", F.explode("links").alias("target"))
        if redirects is not None:
            links = links.unionByName(redirects.select("url", "target"))
        blocked_aliases = store(_find_blocked_aliases(links, rules, store))
        evaluated = _match_rules(page_links.select("page_id", "url"), rules, store)
        inherited_block = F.when(F.col("action").isNull(), F.col("blocked_alias"))
        verdict = F.coalesce(
            "action", F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
        )
        return materialize(
            lookup_join(
                evaluated.withColumn("address", _normalise_url(F.col("url"))),
                blocked_aliases,
                ["address"],
            )
            .withColumns({"verdict": verdict, "blocked_alias": inherited_block})
            .select("page_id", "host", "path", "rule", "verdict", "blocked_alias")
        )


def _rules_by_host(rules: DataFrame) -> DataFrame:
    """Group rules by `domain` as structs that sort with the highest precedence first."""
    host = ascii_lower("host")
    prefix = F.coalesce("path", F.lit(""))
    rule = F.struct(
        (-F.length(F.concat(host, prefix))).alias("precedence"),
        F.when(F.col("action") == ALLOW, ALLOW).otherwise(BLOCK).alias("action"),
        F.concat(host, prefix).alias("rule"),
        prefix.alias("prefix"),
    )
    valid_rules = rules.filter(F.col("host") != "")
    return valid_rules.groupBy(host.alias("domain")).agg(
        F.collect_set(rule).alias("rules")
    )


def _match_rules(urls: DataFrame, rules: DataFrame, store: Store) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the best matching `rule` and its `action`."""
    parsed = urls.withColumns(
        {"host": _extract_host(F.col("url")), "path": _extract_path(F.col("url"))}
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -1 - i) for i in range(max_labels))
    )
    hosts = parsed.select("host").distinct()
    candidates = hosts.withColumn("domain", F.explode(F.array_distinct(domains)))
    host_rules = store(
        lookup_join(candidates, rules, ["domain"], "inner")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("rules")).alias("rules"))
    )
    best_rule = F.array_min(
        F.filter("rules", lambda rule: F.col("path").startswith(rule.prefix))
    )
    evaluated = lookup_join(parsed, host_rules, ["host"]).withColumn(
        "winner", best_rule
    )
    return evaluated.select(*parsed.columns, "winner.rule", "winner.action")


def _find_blocked_aliases(
    links: DataFrame, rules: DataFrame, store: Store
) -> DataFrame:
    """Map each `address` connected to a blocked URL to the smallest such URL (`blocked_alias`)."""
    alias_pairs = links.select(
        _normalise_url(F.col("url")).alias("source"),
        let(_resolve_url(F.col("url"), F.col("target")), _normalise_url).alias(
            "target"
        ),
    )
    alias_pairs = store(alias_pairs).filter("source != target")
    addresses = alias_pairs.select(
        F.explode(F.array("source", "target")).alias("address")
    ).distinct()
    # Materialise the generated ids so they stay stable if tasks are recomputed.
    indexed = store(addresses.withColumn("node", F.monotonically_increasing_id()))
    urls = indexed.withColumn("url", F.concat(F.lit("://"), "address"))
    evaluated = _match_rules(urls, rules, store).select("address", "node", "action")
    nodes = store(evaluated).filter(~F.col("action").eqNullSafe(ALLOW))

    node_ids = nodes.select("address", "node")
    edges = lookup_join(alias_pairs, node_ids.toDF("source", "a"), ["source"], "inner")
    edges = lookup_join(edges, node_ids.toDF("target", "b"), ["target"], "inner")
    members = store(
        nodes.join(connected_components(edges.select("a", "b"), store=store), "node")
    )
    blocked_components = store(
        members.filter(F.col("action") == BLOCK)
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    return lookup_join(members, blocked_components, ["component"], "inner").select(
        "address", "blocked_alias"
    )


def _extract_alias_links() -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_targets(html: Column, tag_pattern: str, url_pattern: str) -> Column:
        return F.transform(
            F.regexp_extract_all(html, F.lit(tag_pattern), 0),
            lambda tag: F.regexp_replace(
                F.regexp_extract(tag, url_pattern, 1), "&amp;", "&"
            ),
        )

    return let(
        F.regexp_replace("html", _HTML_COMMENT_PATTERN, ""),
        lambda html: F.array_remove(
            F.concat(*(extract_targets(html, *patterns) for patterns in _ALIAS_TAGS)),
            "",
        ),
    )


def _resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve `link` against `base_url`. The result may omit the scheme.

    Returns null for empty links, fragment-only links and schemes without `//`, such as `mailto:`.
    """
    origin = F.concat(F.lit("://"), _extract_host(base_url))
    base_dir = F.regexp_extract(_extract_path(base_url), r"(?s)^(.*)/", 1)
    absolute_path = F.when(link.startswith("/"), link).otherwise(
        F.concat(base_dir, F.lit("/"), link)
    )
    return (
        F.when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), F.lit(None))
        .when(link.startswith("?"), F.concat(origin, _extract_path(base_url), link))
        .otherwise(F.concat(origin, let(absolute_path, _remove_dot_segments)))
    )


def _remove_dot_segments(link: Column) -> Column:
    """Resolve the `.` and `..` path segments of a root-relative link."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_extract(path, r"(?s)^(.*)/", 1)
        child = F.concat(path, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", path).otherwise(child)
        )

    path = F.regexp_replace(F.regexp_extract(link, r"^[^?#]*", 0), r"/\.\.?\z", "$0/")
    segments = F.regexp_extract_all(path, F.lit("/([^/]*)"), 1)
    query_and_fragment = F.regexp_extract(link, r"(?s)[?#].*", 0)
    return F.concat(F.aggregate(segments, F.lit(""), apply_segment), query_and_fragment)


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def _extract_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def _normalise_url(url: Column) -> Column:
    """Normalise a URL to a join key of host, path and query, or null if it has no host."""
    path = F.when(_extract_path(url) == "", "/").otherwise(_extract_path(url))
    return F.when(
        _extract_host(url) != "",
        F.concat(_extract_host(url), path, F.regexp_extract(url, _URL_PATTERN, 3)),
    )
