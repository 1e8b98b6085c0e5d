"""Compute output digests for reconciling archives and chat windows with their sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    flatten,
    length,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from zoneplan.llm.chat import parse_windows
from zoneplan.sources.scratch import materialize


def audit_captures(records_df: DataFrame, page_id: Column) -> DataFrame:
    """Return the full payload size and SHA-1 of each response or revisit from ``read_warc``.

    ``page_id`` identifies a record, and refers_to is the page ID of a revisit's original response.
    If that response is missing, the revisit's size, digest and refers_to are null.
    """
    captures_df = records_df.filter("record_type IN ('response', 'revisit')").select(
        page_id.alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        coalesce("refers_to", "record_id").alias("holder"),
    )
    captures_df = materialize(captures_df, "audited-captures")
    responses_df = captures_df.filter("record_type = 'response'")
    originals_df = responses_df.drop("record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits_df = captures_df.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    resolved_df = revisits_df.join(originals_df, "holder", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "holder"
    )


def audit_conversations(windows_df: DataFrame) -> DataFrame:
    """Return counts and SHA-256 digests of the turns and loss text for each conversation.

    Single-section conversations are hashed in the task that formatted them, so only multi-section
    conversations have their text shuffled again. A digest covers the entire conversation, so unlike
    in formatting, each conversation must fit in a single row.
    """
    lines = expr(r"transform(turns, turn -> turn.role || '\n' || turn.text || '\n')")
    part = struct("first_turn", concat_ws("", lines).alias("transcript"), "loss_text")
    loss_text = concat_ws("", "parts.loss_text")
    is_single_section = col("section").isNull()
    digests = struct(
        sha2(concat_ws("", "parts.transcript"), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
    )
    return (
        parse_windows(windows_df)
        .groupBy("conv_id", "section")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
            sort_array(collect_list(part)).alias("parts"),
        )
        .withColumn("digests", when(is_single_section, digests))
        .withColumn("parts", when(~is_single_section, col("parts")))
        .groupBy("conv_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_turns", "formatted_chars", "n_windows")
            ),
            first("digests").alias("digests"),
            sort_array(flatten(collect_list("parts"))).alias("parts"),
        )
        .withColumn("digests", coalesce("digests", digests))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows")
    )
