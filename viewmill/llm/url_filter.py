"""Filters pages using URL allow/block rules, and propagates blocks to aliases of the same content.

Redirects and canonical links group URLs into connected components. A URL with no matching rule is blocked if its
component contains a blocked URL, even one that was never crawled. An explicit allow always takes precedence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    first_matching_label,
    map_values,
    fill_null,
    all_not_null,
)
from viewmill.llm.components import connected_components
from viewmill.llm.markup import attributes, iter_tags
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import scratch, stage

ALLOW, BLOCK = "allow", "block"

_RULE_KEY = ["domain", "prefix"]

_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*+[\d.]*+\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]+)""", re.IGNORECASE
)


@dataclass(frozen=True)
class Rule:
    """An allow/block rule matching paths that start with `path` on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


# Adds the best matching `rule` and its `verdict` to rows with `host` and `path` columns.
_RuleMatcher = Callable[[DataFrame], DataFrame]


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Return one row per page with `page_id`, `host`, `path`, the matching `rule`, `verdict` and `blocked_alias`.

    The longest matching rule applies, with ties resolved in favor of allow. A page with no matching rule is allowed
    unless it is an alias of a blocked URL, reported in `blocked_alias`. `aliases` has `url` and `target` columns and
    defaults to the output of `extract_declared_aliases`; union that with a crawler's redirect log to include HTTP
    redirects. URLs and pages are never truncated.

    A list of rules is inlined into the query plan and suits up to a few hundred rules. A DataFrame of `verdict`, `host`
    and `path` is joined and can be any size. Its null paths default to `/`, and its rows without a host are skipped.

    A URL that is null or lacks `://` has an empty host and path, and matches no rule or alias. Redirect cycles are
    supported. Duplicate rows get the same verdict, empty input returns no rows, and other columns are ignored.
    """
    return _apply_url_rules(pages, F.col("page_id"), rules, aliases).withColumnRenamed(
        "carried", "page_id"
    )


def drop_blocked(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, with all columns unchanged. Only URLs go through rule matching."""
    aliases = extract_declared_aliases(pages) if aliases is None else aliases
    classified = _apply_url_rules(
        pages.select("url").distinct(), F.col("url"), rules, aliases
    )
    blocked_urls = stage(
        project(classified.filter(F.col("verdict") == BLOCK), url="carried")
    )
    return (
        project(pages, "url", row=F.struct("*"))
        .join(blocked_urls, "url", "left_anti")
        .select("row.*")
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` for each canonical link and meta refresh in a page's `html`."""

    def extract_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [
                _extract_alias_targets(url.as_py(), html.as_py())
                for url, html in zip(batch["url"], batch["html"])
            ]
            yield pa.record_batch(
                {
                    "url": batch["url"],
                    "targets": pa.array(targets, pa.list_(pa.string())),
                }
            )

    candidates = pages.filter(
        all_not_null("url") & F.col("html").rlike("(?i)canonical|refresh")
    )
    sanitized = project(
        candidates, url=F.make_valid_utf8("url"), html=F.make_valid_utf8("html")
    )
    return project(
        sanitized.mapInArrow(extract_targets, "url string, targets array<string>"),
        "url",
        target=F.explode("targets"),
    )


def _apply_url_rules(
    pages: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule] | DataFrame,
    aliases: DataFrame | None,
) -> DataFrame:
    match_rules = (
        _make_join_rule_matcher(rules)
        if isinstance(rules, DataFrame)
        else partial(_match_inline_rules, rules=rules)
    )
    aliases = extract_declared_aliases(pages) if aliases is None else aliases
    parsed = project(
        pages,
        carried=passthrough_col,
        address=_normalize_url("url"),
        **_parse_host_and_path("url"),
    )
    classified = match_rules(parsed).join(
        _find_blocked_aliases(aliases, match_rules), "address", "left"
    )
    # Treat a page's normalized URL as an alias too, since a port or userinfo can prevent the raw URL from matching.
    normalized_matches = match_rules(
        project(classified, "address", page=F.struct("*"), **_parse_address())
    )
    blocked_alias = F.coalesce(
        "page.blocked_alias", F.when(F.col("verdict") == BLOCK, F.col("address"))
    )
    inherited_block = F.when(F.col("page.rule").isNull(), blocked_alias)
    return project(
        normalized_matches,
        *("page.carried", "page.host", "page.path", "page.rule"),
        verdict=F.coalesce(
            "page.verdict", F.when(inherited_block.isNotNull(), BLOCK), F.lit(ALLOW)
        ),
        blocked_alias=inherited_block,
    )


def _find_blocked_aliases(aliases: DataFrame, match_rules: _RuleMatcher) -> DataFrame:
    """Return each `address` whose component contains a blocked URL, with the smallest such URL as `blocked_alias`."""
    with scratch(aliases.sparkSession) as step:
        edges = project(
            aliases, one=_normalize_url("url"), other=_normalize_url("target")
        )
        components = connected_components(edges, "one", "other", step)
        roots = project(components, node="component", component="component").distinct()
        members = components.unionByName(roots).withColumnRenamed("node", "address")
        blocked_urls = match_rules(members.withColumns(_parse_address())).filter(
            F.col("verdict") == BLOCK
        )
        blocked_components = summarise(
            blocked_urls, "component", blocked_alias=F.min("address")
        )
        return stage(
            lookup_join(members, blocked_components, "component", "inner").drop(
                "component"
            )
        )


def _match_inline_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def matches(rule: Rule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    ranked_rules: dict[str, Rule] = {}
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != ALLOW, rule.name)
    ):
        ranked_rules.setdefault(rule.name, rule)
    with_rule = rows.withColumn(
        "rule",
        first_matching_label(
            {name: matches(rule) for name, rule in ranked_rules.items()}
        ).cast("string"),
    )
    verdicts = {name: rule.verdict for name, rule in ranked_rules.items()}
    return with_rule.withColumn("verdict", map_values("rule", verdicts).cast("string"))


def _make_join_rule_matcher(rules: DataFrame) -> _RuleMatcher:
    """Build a matcher that joins on each domain suffix of a host, then on path prefixes of that domain's rule lengths.

    Both are many-to-one equi-joins, which avoids a Cartesian product for sites with many pages and many rules.
    """
    normalized_rules = project(
        rules.filter(F.col("host") != ""),
        "verdict",
        domain="host",
        prefix=fill_null("path", "/"),
    )
    rule_stats = collect_aggregates(
        normalized_rules,
        labels=fill_null(F.max(_count_domain_labels("domain")), 1),
        undecided=F.count_if(~fill_null("verdict", "").isin(ALLOW, BLOCK)),
    )
    if rule_stats["undecided"]:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, and {rule_stats['undecided']} do neither"
        )
    # "allow" sorts before "block", so min() resolves conflicting rules in favor of allow.
    verdicts = stage(summarise(normalized_rules, *_RULE_KEY, verdict=F.min("verdict")))
    prefix_lengths = summarise(
        verdicts, "domain", lengths=F.collect_set(F.length("prefix"))
    )

    def match_rules(rows: DataFrame) -> DataFrame:
        depths = F.sequence(
            F.lit(1), F.least(_count_domain_labels("host"), F.lit(rule_stats["labels"]))
        )
        domains = F.transform(
            depths,
            lambda depth: F.call_function(
                "substring_index", "host", F.lit("."), -depth
            ),
        )
        urls = project(
            rows.select("host", "path").distinct(), "*", domain=F.explode(domains)
        )
        prefixes = F.array_distinct(
            F.transform("lengths", lambda length: F.left("path", length))
        )
        candidates = project(
            lookup_join(urls, prefix_lengths, "domain", "inner"),
            *urls.columns,
            prefix=F.explode(prefixes),
        )
        matches = lookup_join(
            candidates.withColumn("rule", F.concat("domain", "prefix")),
            verdicts,
            _RULE_KEY,
            "inner",
        )
        best_matches = summarise(
            matches,
            "host",
            "path",
            winner=F.min(F.struct(-F.length("rule"), "verdict", "rule")),
        )
        return lookup_join(
            rows,
            best_matches.select("host", "path", "winner.rule", "winner.verdict"),
            ["host", "path"],
        )

    return match_rules


def _count_domain_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _parse_host_and_path(url: ColumnOrName) -> dict[str, Column]:
    return {
        "host": F.translate(
            _extract_url_part(url, 1), ascii_uppercase, ascii_lowercase
        ),
        "path": _extract_url_part(url, 2),
    }


def _normalize_url(url: ColumnOrName) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme, userinfo, default port and fragment."""
    parts = _parse_host_and_path(url)
    host = F.regexp_replace(parts["host"], r"^.*@|\.?(:80|:443)?$", "")
    return F.when(
        host != "",
        F.concat(
            host,
            F.coalesce(F.nullif(parts["path"], F.lit("")), F.lit("/")),
            _extract_url_part(url, 3),
        ),
    )


def _parse_address() -> dict[str, Column]:
    return _parse_host_and_path(F.concat(F.lit("://"), "address"))


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(fill_null(url, ""), "://([^/?#]*)([^?#]*)([^#]*)", group)


def _extract_alias_targets(url: str, html: str) -> list[str]:
    base_href, references, targets = None, [], []
    for _, tag, is_end, raw_attrs in iter_tags(html):
        attrs = (
            attributes(raw_attrs)
            if tag in ("base", "link", "meta") and not is_end
            else {}
        )
        if tag == "base" and base_href is None:
            base_href = attrs.get("href")
        elif "canonical" in attrs.get("rel", "").lower().split():
            references.append(attrs.get("href", ""))
        elif attrs.get("http-equiv", "").lower() == "refresh":
            refresh_match = _REFRESH_TARGET_PATTERN.match(attrs.get("content", ""))
            references += refresh_match.groups() if refresh_match else ()
    for reference in filter(None, map(str.strip, references)):
        # Skip URLs that cannot be parsed.
        with suppress(ValueError):
            targets.append(urljoin(urljoin(url, base_href or ""), reference))
    return targets
