"""Per-city planning rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_city_rules(df: DataFrame, city_settings: DataFrame, *rules: str) -> DataFrame:
    """Join the given boolean rule columns by city, defaulting to false for unlisted cities."""
    joined = df.join(city_settings.select("city_name", *rules), "city_name", "left")
    return joined.withColumns(
        {rule: expr(f"coalesce({rule}, false)") for rule in rules}
    )
