"""Match URLs against a rule table of any size, such as a published blocklist with local exceptions.

Instead of being compared with every rule, each URL generates a few candidate join keys: each domain
suffix of its host that has rules, combined with its path truncated to each path length in those
rules. The cost per URL depends on the number of distinct path lengths, even for a site with a
million rules, and every join is an equi-join.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    struct,
    translate,
    when,
)

from zoneplan.llm.url_templates import lookup_with_salting
from zoneplan.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def lowercase_host(host: Column) -> Column:
    """Lowercase the ASCII letters in ``host``, leaving other characters unchanged."""
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def validate_verdict(verdict: str) -> None:
    """Raise ``ValueError`` unless ``verdict`` is ``ALLOW`` or ``BLOCK``."""
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")


def with_matching_rule(urls: DataFrame, rules: DataFrame, output_col: str) -> DataFrame:
    """Add the longest matching rule to ``urls`` (host, path) as ``output_col`` (text, verdict).

    ``rules`` has verdict, host and path columns; others are ignored. Rules with a null verdict or
    host are dropped, a null path defaults to ``/``, and duplicates are removed. Rows are unordered,
    so ties on length go to a blocking rule. The struct is null if no rule matches.
    """
    domain, path = col("domain"), col("path")
    rules, max_labels = _deduplicate_rules(rules)
    path_lengths = rules.groupBy("domain").agg(collect_set(length(path)))
    rule_struct = struct(concat(domain, path).alias("text"), "verdict")
    rule_lookup = rules.select(_build_join_key(domain, path), rule_struct)

    distinct_urls = materialize(urls.select("host", "path").distinct(), "url-paths")
    depths = sequence(lit(1), least(_count_host_labels(col("host")), lit(max_labels)))
    domains = distinct_urls.withColumn("labels", explode(depths))
    domains = domains.withColumn("domain", expr("substring_index(host, '.', -labels)"))
    prefixes = _with_lookup_value(domains, domain, path_lengths, "cuts").withColumn(
        "cut", explode("cuts")
    )
    prefix_key = _build_join_key(domain, left(path, col("cut"))).alias("asked")
    prefixes = prefixes.filter("cut <= length(path)").select("host", "path", prefix_key)
    matches = _with_lookup_value(
        materialize(prefixes, "url-cuts"), col("asked"), rule_lookup, "rule"
    )
    precedence = struct(length("rule.text"), col("rule.verdict") == BLOCK, "rule.text")
    url_key = _build_join_key(col("host"), path)
    best_matches = (
        matches.dropna(subset="rule").groupBy(url_key).agg(max_by("rule", precedence))
    )
    return _with_lookup_value(urls, url_key, best_matches, output_col)


def _deduplicate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized rules, one per domain and path, and the maximum domain label count."""
    domain = lowercase_host(col("host"))
    path = coalesce("path", lit("/"))
    rules = rules.select(domain.alias("domain"), path.alias("path"), "verdict").dropna()
    invalid_verdict = when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    max_labels, invalid_value = rules.agg(
        F.max(_count_host_labels(col("domain"))), F.max(invalid_verdict)
    ).first()
    if invalid_value is not None:
        validate_verdict(invalid_value)
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    rules = rules.groupBy("domain", "path").agg(verdict.alias("verdict"))
    return materialize(rules, "url-rules"), max_labels or 1


def _with_lookup_value(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` from ``lookup`` (key, value), counting rows per key to salt hot keys."""
    key_counts = df.groupBy(key.alias("key")).count()
    lookup_with_counts = key_counts.join(lookup.toDF("key", "value"), "key", "left")
    return lookup_with_salting(
        df, key, materialize(lookup_with_counts, "url-keys"), output_col
    )


def _build_join_key(host: Column, path: Column) -> Column:
    """Concatenate ``host`` and ``path`` with ``?``, a separator that neither can contain."""
    return concat(host, lit("?"), path)


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
