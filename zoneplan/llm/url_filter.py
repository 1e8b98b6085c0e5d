"""Allow or block URLs using hand-written rules, falling back to learned path templates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract,
    struct,
    when,
)

from zoneplan.llm.batches import unique_column_name
from zoneplan.llm.url_lists import (
    ALLOW,
    BLOCK,
    lowercase_host,
    validate_verdict,
    with_matching_rule,
)
from zoneplan.llm.url_templates import TemplateTree, TreeSettings

MIN_PURITY = 0.8

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        validate_verdict(self.verdict)

    def __str__(self) -> str:
        return self.host + self.path


def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Learn path templates from ``pages`` (url, bad), where bad is null for unlabelled pages.

    Duplicate rows are counted and other columns are ignored. Empty input produces an empty tree.
    """
    return TemplateTree.learn(_with_host_and_path(pages.select("url", "bad")), settings)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] | DataFrame = (),
    min_purity: float = MIN_PURITY,
) -> DataFrame:
    """Add or replace the host, path, rule, verdict, template and purity columns of ``pages`` (url).

    The host follows the first ``://``, with A-Z lowercased; the path ends before ``?`` or ``#``.
    The longest matching rule applies, with ties going to the first. If none matches, rule is null
    and the URL is blocked if its template's purity is at least ``min_purity``. Unknown hosts are
    allowed. A sequence of ``rules`` is compiled into one expression; pass a large rule set as a
    DataFrame in the format that ``with_matching_rule`` expects.

    A null URL, or one without ``://``, gets an empty host and path and is classified as usual.
    URLs are never truncated, duplicate rows are preserved, and empty input returns no rows. Rows
    are shuffled if there are too many paths to broadcast, so drop large columns first.
    """
    template_col, rule_col = (
        unique_column_name(pages) + suffix for suffix in ("place", "fit")
    )
    urls = _with_host_and_path(pages)
    if isinstance(rules, DataFrame):
        urls = with_matching_rule(urls, rules, rule_col)
    else:
        urls = urls.withColumn(rule_col, _match_longest_rule(rules))
    annotated_urls = tree.locate(urls, template_col)
    rule = annotated_urls[rule_col]
    template = annotated_urls[template_col]
    template_verdict = when(template.purity >= min_purity, BLOCK).otherwise(ALLOW)
    return annotated_urls.withColumns(
        {
            "rule": rule["text"],
            "verdict": coalesce(rule.verdict, template_verdict),
            "template": template.template,
            "purity": template.purity,
        }
    ).drop(template_col, rule_col)


def get_rejected_templates(
    tree: TemplateTree, min_purity: float = MIN_PURITY
) -> DataFrame:
    """Return the templates that ``classify_urls`` blocks, for review before deploying a tree.

    Each row has template, depth (0 for a whole host), n_urls, n_labelled, n_bad, purity and
    n_branches, the number of branches merged into the template. An empty tree returns no rows.
    """
    rejected = tree.branches.filter(col("purity") >= min_purity)
    group_cols = "template", "depth", "n_urls", "n_labelled", "n_bad", "purity"
    return rejected.groupBy(*group_cols).agg(count("*").alias("n_branches"))


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": lowercase_host(host), "path": path})


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the text and verdict of the longest matching rule, or null if none matches."""

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(
            lowercase_host(lit(f".{rule.host}"))
        )
        rule_struct = struct(
            lit(str(rule)).alias("text"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    no_match = lit(None).cast("struct<text: string, verdict: string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=lambda rule: -len(str(rule)))), no_match
    )
