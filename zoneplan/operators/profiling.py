"""Single-pass data quality checks for table keys and columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from zoneplan.functions.arithmetic import total


def union_with_label(
    label_column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading ``label_column``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def audit_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row uniqueness report for ``keys``. A null in any key column fails the check."""
    key_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_counts = rows.groupBy(*keys).count()
    return key_counts.agg(
        total("count").alias("n_rows"),
        total(when(~key_not_null, col("count"))).alias("n_null_key_rows"),
        count_if(key_not_null).alias("n_distinct_keys"),
    ).withColumn("is_unique", expr("n_rows = n_distinct_keys"))


def require_unique(rows: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise ``ValueError`` with a few examples if ``rows`` contains duplicate keys."""
    duplicates = rows.groupBy(*keys).count().filter("count > 1").take(5)
    if duplicates:
        raise ValueError(
            f"{what} repeats keys, among them {[row.asDict() for row in duplicates]}"
        )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null statistics, mean, min and max for each of the double-typed ``columns``."""
    profile_structs = ", ".join(
        f"""struct('{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
            try_divide(100 * (count(*) - count({name})), count(*)) AS null_pct,
            avg({name}) AS mean_value, min({name}) AS min_value, max({name}) AS max_value)"""
        for name in columns
    )
    return rows.agg(expr(f"array({profile_structs})").alias("profiles")).select(
        inline("profiles")
    )


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Count nulls per column and rank columns by descending null count, then by name."""
    non_null_counts = [
        struct(count(c).alias("n_present"), lit(c).alias("name")) for c in rows.columns
    ]
    return (
        rows.agg(
            count("*").alias("n_rows"),
            sort_array(array(*non_null_counts)).alias("counts"),
        )
        .select("n_rows", posexplode("counts").alias("place", "counted"))
        .selectExpr(
            "counted.name AS column_name",
            "n_rows - counted.n_present AS n_null",
            "try_divide(100 * (n_rows - counted.n_present), n_rows) AS null_pct",
            "place + 1 AS null_rank",
        )
    )
