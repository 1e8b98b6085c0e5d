"""Path template trees that find the sections of a site with bad pages, in pure Spark SQL functions.

Each host is the root of a tree, and each path segment adds a level. Numbers and long hexadecimal
ids are replaced with ``#``, and rare segments with the wildcard ``*``. Sibling branches whose bad
label rates do not differ significantly are merged along with their subtrees, and named after the
first branch plus the number of others: ``shop.example/de|+2/item/#.html``.

All trees are built level by level from counts per distinct path shape, so no task has to hold an
entire host.
"""

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    rtrim,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
)

from zoneplan.llm.model_files import load_model, save_model
from zoneplan.sources.scratch import materialize

# Digits in a percent escape encode a character, so they are not matched as a number.
_VARIABLE = r"[0-9a-fA-F-]{16,}|(?<!%)(?<!%.)[0-9]+"

_COUNTS = ("n_urls", "n_labelled", "n_bad")
_NODE = ("depth", "template", *_COUNTS, "prior", "purity")

# Siblings are first bucketed into this many bands by bad label rate, to bound the cost of merging.
_BANDS = 20

# A join key with more URLs than this is salted across tasks, provided it is among the _HOT_KEYS
# most frequent keys.
MAX_TASK_URLS = 1_000_000
_HOT_KEYS = 1000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters that control how much a tree generalises.

    A segment needs ``min_urls`` URLs to get its own branch, and a branch needs ``min_labelled``
    labels to be compared with its siblings. Siblings that differ by more than ``max_z`` standard
    errors are not merged. A template's purity is smoothed towards a prior from the rest of its
    site, weighted as ``smoothing`` labels. The segment at ``max_depth`` holds the rest of the path.
    """

    min_urls: int = 20
    min_labelled: int = 10
    max_z: float = 3.0
    smoothing: float = 2.0
    max_depth: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """A tree stored as a DataFrame with one row per branch, along with its settings.

    A branch is a parent template plus one segment. It covers branch_urls URLs and leads to a
    template at a given depth. n_urls, n_labelled and n_bad count all URLs at or below that
    template, and purity is their smoothed bad label rate.
    """

    branches: DataFrame
    settings: TreeSettings

    @classmethod
    def learn(
        cls, urls: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "TemplateTree":
        """Learn a tree per host from ``urls`` (host, path, bad); bad is null if unlabelled."""
        counts = F.count("*"), F.count("bad"), count_if("bad")
        shapes = urls.groupBy(_url_shape()).agg(
            *(count.alias(name) for count, name in zip(counts, _COUNTS))
        )
        shapes = materialize(shapes, "url-shapes")
        total_exprs = (coalesce(F.sum(name), lit(0)) for name in _COUNTS)
        n_levels, *totals = shapes.agg(
            F.max(size(_split_segments(settings))), *total_exprs
        ).first()
        frontier = shapes.withColumn("node", _build_root_node(*totals))
        levels = []
        for depth in range(n_levels or 1):
            if depth:
                deeper_shapes = frontier.filter(size(_split_segments(settings)) > depth)
                frontier = materialize(
                    _descend_level(deeper_shapes, levels[-1], depth - 1, settings),
                    "url-walk",
                )
            levels.append(
                materialize(_build_branches(frontier, depth, settings), "url-branches")
            )
        return cls(reduce(DataFrame.union, levels), settings)

    def save(self, folder: str) -> None:
        """Save the tree to a new ``folder``. Settings are written last, as a completion marker."""
        spark = self.branches.sparkSession
        self.branches.write.parquet(f"{folder}/branches")
        save_model(
            spark, f"{folder}/settings", "URL templates", **asdict(self.settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TemplateTree":
        """Load a saved tree and its settings, so paths are split to the depth used in training."""
        settings = TreeSettings(
            **load_model(spark, f"{folder}/settings", "URL templates")
        )
        return cls(spark.read.parquet(f"{folder}/branches"), settings)

    def locate(self, urls: DataFrame, name: str) -> DataFrame:
        """Add a struct column ``name`` (template, purity) to ``urls`` (host, path).

        Each URL gets its deepest matching template. Both fields are null for an unknown host.
        """
        frontier = (
            urls.groupBy(_url_shape())
            .count()
            .withColumn("node", _build_root_node(0, 0, 0))
        )
        (max_depth,) = self.branches.agg(coalesce(F.max("depth"), lit(0))).first()
        for depth in range(max_depth + 1):
            level = self.branches.filter(col("depth") == depth)
            frontier = _descend_level(frontier, level, depth, self.settings)
        matched_node = when(
            col("node.depth") >= 0, struct("node.template", "node.purity")
        )
        template_lookup = materialize(
            frontier.select("shape", "count", matched_node.alias("place")), "url-places"
        )
        return lookup_with_salting(urls, _url_shape(), template_lookup, name)


def _url_shape() -> Column:
    path = regexp_replace(substr("path", lit(2)), _VARIABLE, "#")
    return concat("host", lit("/"), path).alias("shape")


def _split_segments(settings: TreeSettings) -> Column:
    """Split a shape into host and path segments. Folders keep their slash to differ from pages."""
    return split("shape", "(?<=/)", settings.max_depth + 1)


def _to_wildcard(segment: Column) -> Column:
    return when(segment.endswith("/"), "*/").when(segment.isNotNull(), "*")


def _build_root_node(*counts: int) -> Column:
    """Build the parent node of all hosts, with a uniform prior over good and bad."""
    values = -1, "", *(lit(count).cast("bigint") for count in counts), 0.5, 0.5
    return struct(*(lit(value).alias(name) for value, name in zip(values, _NODE)))


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]


def _build_branches(
    frontier: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Build the branches at ``depth`` from the shapes and their parent nodes in ``frontier``."""
    segment = col("segment")
    branches = frontier.groupBy(
        "node", _split_segments(settings)[depth].alias("segment")
    ).agg(*_sum_counts())
    unmerged = struct(segment.alias("name"), *_COUNTS)
    if depth:
        generalised = when(
            col("n_urls") < settings.min_urls, _to_wildcard(segment)
        ).otherwise(segment)
        branches = branches.groupBy("node", generalised.alias("segment")).agg(
            *_sum_counts()
        )
        branches = _with_merged_group(branches, settings).withColumn(
            "own", coalesce("merged", unmerged)
        )
    else:
        branches = branches.withColumn("own", unmerged)

    def smooth_rate(n_bad: Column, n_labelled: Column, prior: Column) -> Column:
        return (n_bad + settings.smoothing * prior) / (n_labelled + settings.smoothing)

    # Exclude the child's own labels from its prior to avoid double counting them across levels.
    parent, child = col("node"), col("own")
    prior = smooth_rate(
        parent.n_bad - child.n_bad, parent.n_labelled - child.n_labelled, parent.prior
    )
    return branches.select(
        concat(parent.template, segment).alias("branch"),
        col("n_urls").alias("branch_urls"),
        lit(depth).alias("depth"),
        concat(parent.template, child["name"]).alias("template"),
        *(child[name].alias(name) for name in _COUNTS),
        prior.alias("prior"),
        smooth_rate(child.n_bad, child.n_labelled, prior).alias("purity"),
    )


def _with_merged_group(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add the name and counts of the merged sibling group to each branch with enough labels.

    Bands are merged into a group in ascending order, until the average branch in the next band
    differs significantly from the average branch in the group. Testing their totals instead would
    mistake the sampling noise that sorted them into bands for a real difference.
    """

    def merge_or_start_group(group: Column, band: Column) -> Column:
        (n1, p1), (n2, p2) = (
            (stats.n_labelled / stats.members, stats.n_bad / stats.n_labelled)
            for stats in (group, band)
        )
        pooled = (n1 * p1 + n2 * p2) / (n1 + n2)
        is_similar = (p1 - p2) ** 2 <= settings.max_z**2 * pooled * (1 - pooled) * (
            1 / n1 + 1 / n2
        )
        sums = ((group[name] + band[name]).alias(name) for name in stat_cols)
        return when(is_similar, struct(group.band.alias("band"), *sums)).otherwise(band)

    stat_cols = ("members", "n_labelled", "n_bad")
    has_enough_labels = col("n_labelled") >= max(settings.min_labelled, 1)
    branches = branches.withColumns(
        {
            "siblings": concat("node.template", _to_wildcard(col("segment"))),
            "band": when(has_enough_labels, expr(f"{_BANDS} * n_bad DIV n_labelled")),
        }
    )
    wildcard_first = struct(col("segment") != _to_wildcard(col("segment")), "segment")
    band_window = Window.partitionBy("siblings").orderBy("band")
    group_window = Window.partitionBy("siblings", "group")
    running_bands = col("so_far")
    first = F.min("first").over(group_window).segment
    n_others = F.sum("members").over(group_window) - 1
    slash = when(first.endswith("/"), "/").otherwise("")
    name_with_count = format_string("%s|+%d%s", rtrim(first, lit("/")), n_others, slash)
    group_name = when(
        (n_others == 0) | (first == _to_wildcard(first)), first
    ).otherwise(name_with_count)
    merged = struct(
        group_name.alias("name"),
        *(F.sum(c).over(group_window).alias(c) for c in _COUNTS),
    )
    join_key = concat("siblings", "band")
    groups = (
        branches.filter(has_enough_labels)
        .groupBy("siblings", "band")
        .agg(
            F.count("*").alias("members"),
            F.min(wildcard_first).alias("first"),
            *_sum_counts(),
        )
        .withColumn(
            "so_far", collect_list(struct("band", *stat_cols)).over(band_window)
        )
        .withColumn(
            "group",
            aggregate(
                F.slice(running_bands, 2, _BANDS),
                running_bands[0],
                merge_or_start_group,
            ).band,
        )
        .select(join_key.alias("key"), "members", merged.alias("merged"))
    )
    return lookup_with_salting(
        branches, join_key, materialize(groups, "url-groups"), "merged"
    )


def _descend_level(
    frontier: DataFrame, level: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Advance each shape to the child matching its segment at ``depth``, or else the wildcard."""
    nodes = level.select("branch", "branch_urls", struct(*_NODE))
    segment = get(_split_segments(settings), depth)
    for candidate in (segment, _to_wildcard(segment)) if depth else (segment,):
        branch_key = when(
            col("node.depth") == depth - 1, concat("node.template", candidate)
        )
        frontier = lookup_with_salting(frontier, branch_key, nodes, "child")
        frontier = frontier.withColumn("node", coalesce("child", "node")).drop("child")
    return frontier


def lookup_with_salting(
    df: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` by looking up ``key`` in a materialized ``table`` (key, row count, value).

    Spark broadcasts a small table. To avoid join skew with a large one, rows with a hot key or a
    null key are salted by partition id.
    """
    key_col, count_col, salt_col, row_salt_col = (
        f"{name}_{suffix}" for suffix in ("key", "rows", "salt", "task")
    )
    table = table.toDF(key_col, count_col, name)
    hot_keys = (
        table.filter(col(count_col) > MAX_TASK_URLS)
        .orderBy(desc(count_col))
        .limit(_HOT_KEYS)
    )
    salt_counts = hot_keys.select(
        xxhash64(key_col), ceil(col(count_col) / MAX_TASK_URLS)
    ).collect()
    salt_count_map = create_map(
        *(lit(n).cast("bigint") for pair in salt_counts or [(0, 1)] for n in pair)
    )

    def get_salt_count(join_key: Column) -> Column:
        return coalesce(try_element_at(salt_count_map, xxhash64(join_key)), lit(1))

    partition_id = spark_partition_id()
    salted = df.withColumn(
        row_salt_col,
        when(key.isNull(), partition_id).otherwise(partition_id % get_salt_count(key)),
    )
    replicated = table.withColumn(
        salt_col, explode(sequence(lit(0), get_salt_count(col(key_col)) - 1))
    )
    join_condition = (key == col(key_col)) & (col(row_salt_col) == col(salt_col))
    return salted.join(replicated, join_condition, "left").drop(
        key_col, count_col, salt_col, row_salt_col
    )
