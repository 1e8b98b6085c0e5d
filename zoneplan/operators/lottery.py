"""Weekly lottery that breaks ties between riders without favouring low ids.

The draw uses a deterministic hash instead of a random generator, so it is independent of row order,
partitioning and task retries. Anyone can verify a ticket from the week's seed:
``printf 20240915:17 | sha256sum``. Adding or removing a rider preserves the others' relative order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, substring

from zoneplan.operators.ranking import with_row_number

DRAW_NO_COLUMN = "draw_no"

# Tickets are uniformly distributed, so a 3-digit hex prefix gives 4,096 even buckets per market.
_RUN_DIGITS = 3


def ticket(seed: int) -> Column:
    """Return the rider's lottery ticket: the SHA-256 hex digest of '<seed>:<rider_id>'."""
    return sha2(concat(lit(f"{seed:d}:"), col("rider_id").cast("string")), 256)


def with_draw(riders: DataFrame, seed: int) -> DataFrame:
    """Add each rider's ticket and draw_no, their 1-based rank in the market by ascending ticket."""
    hashed_df = riders.withColumn("ticket", ticket(seed))
    bucketed_df = hashed_df.withColumn("opening", substring("ticket", 1, _RUN_DIGITS))
    return with_row_number(
        bucketed_df, "market", ["opening"], "ticket", DRAW_NO_COLUMN
    ).drop("opening")
