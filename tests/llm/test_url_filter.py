"""Tests for URL filtering. All hosts and URLs are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest

from tests.builders import configured
from tests.compare import assert_same_rows
from tests.llm.corpus_data import create_documents_df, generate_text
from zoneplan.llm import queries, url_templates
from zoneplan.llm.corpus import read_table
from zoneplan.llm.url_filter import (
    UrlRule,
    classify_urls,
    learn_templates,
    get_rejected_templates,
)
from zoneplan.llm.url_templates import TemplateTree, TreeSettings

PAGES_SCHEMA = "url STRING, bad BOOLEAN"
RULES_SCHEMA = "verdict STRING, host STRING, path STRING"


def parse_host_and_path(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    return host.encode().lower().decode(), path


def tally(pages):
    return sum(is_bad is not None for *_, is_bad in pages), sum(
        bool(is_bad) for *_, is_bad in pages
    )


def reference_merge_siblings(siblings, settings):
    """Yield one list of sibling segments for each merged branch."""

    def compute_label_stats(segments):
        n_labelled, n_bad = tally(
            [page for segment in segments for page in siblings[segment]]
        )
        return n_labelled / len(segments), n_bad / n_labelled

    buckets, groups = defaultdict(list), []
    for segment, pages in siblings.items():
        n_labelled, n_bad = tally(pages)
        buckets[
            20 * n_bad // n_labelled if n_labelled >= settings.min_labelled else None
        ].append(segment)
    yield from ([segment] for segment in buckets.pop(None, []))
    for _, bucket in sorted(buckets.items()):
        (n, p), (m, q) = compute_label_stats(
            groups[-1] if groups else bucket
        ), compute_label_stats(bucket)
        pooled_rate = (n * p + m * q) / (n + m)
        if groups and (p - q) ** 2 <= settings.max_z**2 * pooled_rate * (
            1 - pooled_rate
        ) * (1 / n + 1 / m):
            groups[-1] += bucket
        else:
            groups.append(bucket)
    yield from groups


def reference_path_templates(pages, settings, template="", prior=0.5):
    """Yield (index, template, purity) for each (index, remaining segments, is_bad) in ``pages``."""
    n_labelled, n_bad = tally(pages)
    purity = (n_bad + settings.smoothing * prior) / (n_labelled + settings.smoothing)
    yield from ((index, template, purity) for index, rest, _ in pages if not rest)
    pages_by_segment = defaultdict(list)
    siblings_by_suffix = defaultdict(lambda: defaultdict(list))
    for index, rest, is_bad in (page for page in pages if page[1]):
        pages_by_segment[rest[0]].append((index, rest[1:], is_bad))
    for segment, child_pages in pages_by_segment.items():
        suffix = "/" * segment.endswith("/")
        is_rare = template and len(child_pages) < settings.min_urls
        siblings_by_suffix[suffix]["*" + suffix if is_rare else segment] += child_pages
    for suffix, siblings in siblings_by_suffix.items():
        for group in (
            reference_merge_siblings(siblings, settings)
            if template
            else [[s] for s in siblings]
        ):
            name = min(group).removesuffix("/") + f"|+{len(group) - 1}" * (
                len(group) > 1
            )
            name = "*" if "*" + suffix in group else name
            child_pages = [page for segment in group for page in siblings[segment]]
            n_other_labelled = n_labelled - tally(child_pages)[0]
            n_other_bad = n_bad - tally(child_pages)[1]
            child_prior = (n_other_bad + settings.smoothing * prior) / (
                n_other_labelled + settings.smoothing
            )
            yield from reference_path_templates(
                child_pages, settings, template + name + suffix, child_prior
            )


def reference_url_verdicts(rows, rules, settings=TreeSettings()):
    pages = []
    for index, (url, is_bad) in enumerate(rows):
        host, path = parse_host_and_path(url)
        masked_path = re.sub(r"[0-9a-fA-F-]{16,}|(?<!%)(?<!%.)[0-9]+", "#", path[1:])
        *directories, leaf = masked_path.split("/", settings.max_depth - 1)
        pages.append(
            (index, [f"{part}/" for part in (host, *directories)] + [leaf], is_bad)
        )
    for index, template, purity in reference_path_templates(pages, settings):
        host, path = parse_host_and_path(rows[index][0])
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        verdict = rule.verdict if rule else "block" if purity >= 0.8 else "allow"
        yield host, path, rule and str(rule), verdict, template, purity


def generate_site_pages(pattern, count, bad_fraction):
    """Yield pages with a number for {n} and a rare word for {word}, unlabelled if ``bad_fraction`` is None."""
    for n in range(count):
        url = "https://" + pattern.format(
            n=n, word=generate_text(n, 3).replace(" ", "_")
        )
        yield url, None if bad_fraction is None else n < bad_fraction * count


SHOP_PAGES = [
    *generate_site_pages("shop.test/en/item/{n}.html", 100, 0.02),
    *generate_site_pages("shop.test/de/item/{n}.html?ref={word}", 80, 0.05),
    *generate_site_pages("shop.test/en/tag/{word}", 15, 1),
    *generate_site_pages("shop.test/de/tag/{word}", 15, 1),
    *generate_site_pages("shop.test/user/{word}/links", 60, 0.95),
    *generate_site_pages("shop.test/user", 30, 0),
    *generate_site_pages("shop.test/help/{n}", 40, None),
    *generate_site_pages("farm.test/{word}/{n}", 30, 1),
    *generate_site_pages("tiny.test/a/b/c/d/{n}", 2, 1),
]
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/x",
    "://",
    "a://B.NET",
    "x://Ü.Example.NET/en/?a#b",
]
EDGE_CASE_URLS += [
    "h://badnet/",
    "h://example.net:80/",
    "h://a.org?/fr/",
    "h://x.org/fr",
    "h://org/FR/",
]
EDGE_CASE_URLS += ["h://example.com/de/://org/fr/", "\nh://a\n.net/\n"]
EDGE_CASE_URLS += ["h://net/?/en/", "h://*/*/*", "h://x/%D0%9F2%41/$1\\"]
EDGE_CASE_URLS += ["h://long.test" + "/a1" * 200_000, "h://long.test/" + "f0" * 200_000]


def test_templates_merge_and_generalise_to_unseen_urls(spark, tmp_path):
    tree = learn_templates(create_documents_df(spark, SHOP_PAGES, PAGES_SCHEMA))
    tree.branches.write.parquet(f"{tmp_path}/tree")
    tree = TemplateTree(spark.read.parquet(f"{tmp_path}/tree"), tree.settings)
    expected = [
        ("shop.test/en/item/987654.html", "shop.test/de|+1/item/#.html", "allow"),
        # Neither language has enough tag pages alone, so this template requires merging them.
        ("shop.test/de/tag/new", "shop.test/de|+1/tag/*", "block"),
        ("shop.test/user/nobody/links", "shop.test/user/*/links", "block"),
        ("shop.test/user/nobody/unheard/of", "shop.test/user/*/", "block"),
        ("shop.test/user/staff/links", "shop.test/user/*/links", "allow"),
        ("shop.test/user", "shop.test/user", "allow"),
        ("shop.test/help/1", "shop.test/help/#", "allow"),
        ("FARM.test/anything/5", "farm.test/*/#", "block"),
        ("tiny.test/a/b/c/d/7", "tiny.test/*/*/*/*/*", "allow"),
        ("unknown.test/user/nobody/links", None, "allow"),
    ]
    expected = [(f"http://{url}", *outcome) for url, *outcome in expected]
    unseen_df = create_documents_df(
        spark, [(url, "old") for url, *_ in expected], "url STRING, verdict STRING"
    )
    classified_df = classify_urls(
        unseen_df, tree, [UrlRule("allow", "Shop.test", "/user/staff/")]
    )
    assert_same_rows(classified_df.select("url", "template", "verdict"), expected)
    assert classified_df.columns[: len(unseen_df.columns)] == unseen_df.columns


def test_saved_tree_preserves_settings_and_lists_only_blocked_templates(
    spark, tmp_path
):
    settings = TreeSettings(max_depth=2, smoothing=1.0)
    output_dir = f"{tmp_path}/tree"
    learn_templates(
        pages := create_documents_df(spark, SHOP_PAGES, PAGES_SCHEMA), settings
    ).save(output_dir)
    tree = TemplateTree.load(spark, output_dir)
    classified_rows = classify_urls(pages, tree).drop(*pages.columns).collect()
    assert tree.settings == settings
    assert_same_rows(classified_rows, reference_url_verdicts(SHOP_PAGES, [], settings))
    rejected = {row.template: row for row in get_rejected_templates(tree).collect()}
    assert all(
        (row.verdict == "block") == (row.template in rejected)
        for row in classified_rows
    )
    assert (
        rejected["farm.test/"][1:5] == (0, 30, 30, 30) and "shop.test/" not in rejected
    )
    with pytest.raises(Exception, match="already exists"):
        tree.save(output_dir)


def test_edge_case_urls_match_reference_with_salted_shuffle_joins(spark, monkeypatch):
    rng = Random(0)
    settings = TreeSettings(min_urls=5, min_labelled=4, max_z=2, max_depth=3)
    rows = SHOP_PAGES + [
        (url, rng.choice([None, True, False]))
        for url in EDGE_CASE_URLS + EDGE_CASE_URLS[:-2] * 5
    ]
    rows += [("http://hot.test/same", False)] * 500
    for directory in "abcdefghijkl":
        rows += generate_site_pages(
            f"m.example.com/{directory}/x/{{n}}/", rng.randint(2, 60), rng.random()
        )
    monkeypatch.setattr(url_templates, "MAX_TASK_URLS", 40)
    pages = create_documents_df(spark, rows, PAGES_SCHEMA)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        classified_df = classify_urls(
            pages, learn_templates(pages, settings), queries.URL_RULES
        )
        expected = reference_url_verdicts(rows, queries.URL_RULES, settings)
        assert_same_rows(classified_df.drop(*pages.columns), expected)
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
        ):
            partitions_df = classified_df.selectExpr(
                "host", "spark_partition_id()"
            ).filter("host = 'hot.test'")
            assert partitions_df.distinct().count() > 1


def test_sample_pages_match_reference(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    word_sets = [set(re.findall(r"\w+", page.html.lower(), re.ASCII)) for page in pages]
    rows = [
        (page.url, bool(words & set(queries.SUSPECT_WORDS)))
        for page, words in zip(pages, word_sets)
    ]
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(
        classified_df.drop("page_id"), reference_url_verdicts(rows, queries.URL_RULES)
    )


def test_empty_tree_classifies_by_rules_only(spark):
    empty_df = create_documents_df(spark, [], PAGES_SCHEMA)
    tree = learn_templates(empty_df)
    pages = [("h://a.net/", None), ("h://a.org/", None)]
    assert (
        classify_urls(empty_df, tree).collect()
        == get_rejected_templates(tree).collect()
        == []
    )
    classified_df = classify_urls(
        create_documents_df(spark, pages, PAGES_SCHEMA), tree, queries.URL_RULES
    )
    expected = [("net/", "block", None), (None, "allow", None)]
    assert_same_rows(classified_df.select("rule", "verdict", "purity"), expected)
    with pytest.raises(ValueError, match="not 'deny'"):
        UrlRule("deny", "a.org")


def test_rules_table_matches_reference_with_salted_shuffle_joins(spark, monkeypatch):
    rng = Random(0)

    def generate_host():
        return ".".join([*rng.choices(["a", "b", "ab"], k=rng.randrange(4)), "test"])

    def generate_path():
        return "/" + "".join(rng.choices("xé/", k=rng.randrange(6)))

    rule_rows = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path() + "x")
        for _ in range(400)
    ]
    rule_rows += [
        ("block", "", ""),
        ("block", "net", "/"),
        ("allow", "long.test", "/a1" * 50_000),
    ]
    rules = sorted(
        (UrlRule(*rule) for rule in rule_rows),
        key=lambda rule: (rule.verdict, str(rule)),
    )
    rule_rows += [
        ("block", "NET", None),
        (None, "test", "/"),
        ("block", None, "/"),
        *rule_rows[:50],
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(f"h://{generate_host()}{generate_path()}" for _ in range(600)),
        *["h://a.b.net/hot"] * 300,
    ]
    rows = [(url, None) for url in [*urls, "h://" + "a." * 100_000 + "net/"]]
    expected = [row[:4] for row in reference_url_verdicts(rows, rules[::-1])]
    assert len({row[2] for row in expected}) > 50

    tree = learn_templates(create_documents_df(spark, [], PAGES_SCHEMA))
    pages = create_documents_df(spark, rows, PAGES_SCHEMA)
    monkeypatch.setattr(url_templates, "MAX_TASK_URLS", 40)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        classified_df = classify_urls(
            pages, tree, create_documents_df(spark, rule_rows, RULES_SCHEMA)
        )
        assert_same_rows(
            classified_df.select("host", "path", "rule", "verdict"), expected
        )
    assert classified_df.columns == classify_urls(pages, tree).columns


def test_empty_rules_table_has_no_effect_and_unknown_verdict_is_rejected(spark):
    empty_df, pages = (
        create_documents_df(spark, rows, PAGES_SCHEMA)
        for rows in ([], [("h://a.net/", None)])
    )
    tree = learn_templates(empty_df)
    classified_df = classify_urls(
        pages, tree, create_documents_df(spark, [], RULES_SCHEMA)
    )
    assert_same_rows(classified_df.select("rule", "verdict"), [(None, "allow")])
    assert classify_urls(
        empty_df,
        tree,
        create_documents_df(spark, [("block", "net", "/")], RULES_SCHEMA),
    ).isEmpty()
    with pytest.raises(ValueError, match="not 'deny'"):
        classify_urls(
            pages,
            tree,
            create_documents_df(spark, [("deny", "net", "/")], RULES_SCHEMA),
        )
