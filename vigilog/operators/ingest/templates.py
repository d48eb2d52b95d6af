"""Log template mining over unparsed lines, to show which parsing rules are worth writing next.

The method is frequent-word clustering (Vaarandi, "A Data Clustering Algorithm for Mining Patterns from Event
Logs", 2003). It needs only token counts, which avoids pairwise comparison of messages.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from vigilog.functions import sshd
from vigilog.functions.text import extract_groups, strip
from vigilog.operators.frames import evaluate_once, union_with_label
from vigilog.operators.ingest.parsing import with_ingest_status
from vigilog.operators.joins import lookup_join
from vigilog.schemas import AUTH
from vigilog.sources.scratch import materialize, store

WILDCARD = "<*>"

# Matches an optional syslog header with a classic or ISO timestamp. Captures the process and the message.
_SYSLOG_HEADER_PATTERN = (
    r"(?:(?:\w{3}\s++[0-9]++\s++[0-9:]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}T\S++)"
    r"\s++\S++\s++([^\s\[:]++)(?:\[[0-9]*+\])?:\s*+)?(.*)"
)

# Replacement -> regex for normalizing whitespace and masking variable values. Applied in this order.
_MASK_PATTERNS = {
    " ": r"(?U)\s\s+|[\s&&[^ ]]",
    "<time>": r"(?<![\w:])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}T\S+|[0-9]{2}:[0-9]{2}:[0-9]{2}(?![\w:]))",
    "<ip>": r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b|(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}\b",
    "<num>": r"\b[0-9]+\b",
}


def find_unparsed_lines(auth_lines: DataFrame, system_lines: DataFrame) -> DataFrame:
    """Return (source, line) for auth lines skipped by the ingest parser and system lines skipped by the audit."""
    attempts = (
        sshd.extract_message("line", message, sshd.PROTOCOL_SUFFIX)
        for message in sshd.PASSWORD_MESSAGES
    )
    skipped = {
        "auth": with_ingest_status(auth_lines, AUTH).filter(col("fate") == "skipped"),
        "system": system_lines.filter(
            coalesce(*attempts).isNull() & (strip("line") != "")
        ),
    }
    return union_with_label(
        "source",
        {name: df.select(strip("line").alias("line")) for name, df in skipped.items()},
    )


def _mask_variables(message: Column) -> Column:
    for mask, pattern in _MASK_PATTERNS.items():
        message = regexp_replace(message, pattern, mask)
    return message


def _refine_templates(
    messages: DataFrame, tokens: Column, min_share: float, min_coverage: float
) -> DataFrame:
    """Build a `template` from the constant `tokens` within each `group` of messages, and regroup by it.

    A token is constant if it appears at its position in at least `min_share` of the group's lines, and the
    frequent tokens at that position together cover at least `min_coverage` of them. The coverage check keeps
    a very active account's username from being mistaken for constant text.
    """
    line_count = col("lines")
    group_size = col("size")
    group_sizes = messages.groupBy("group").agg(F.sum(line_count).alias("size"))
    exploded = messages.select(
        "group", line_count, posexplode(tokens).alias("place", "word")
    )
    token_counts = exploded.groupBy("group", "place", "word").agg(
        F.sum(line_count).alias("lines")
    )
    is_frequent = line_count >= greatest(
        group_size * min_share, least(group_size, lit(2))
    )
    # Only the top 1 / min_share tokens per position can be frequent. Spark applies this limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy("group", "place").orderBy(line_count.desc(), "word")
    )
    constant_tokens = (
        token_counts.withColumn("rank", rank)
        .filter(col("rank") <= math.ceil(1 / min_share))
        .join(group_sizes, "group")
        .filter(is_frequent)
        .withColumn(
            "covered", F.sum(line_count).over(Window.partitionBy("group", "place"))
        )
        .filter(col("covered") >= group_size * min_coverage)
        .groupBy("group")
        .agg(collect_list(concat_ws(" ", "place", "word")).alias("fixed"))
    )

    def mask_token(token: Column, position: Column) -> Column:
        return when(
            array_contains("fixed", concat_ws(" ", position, token)), token
        ).otherwise(WILDCARD)

    return (
        lookup_join(messages, constant_tokens, ["group"], "left")
        .withColumn("template", array_join(transform(tokens, mask_token), " "))
        .withColumn("group", xxhash64("group", "template"))
        .drop("fixed")
    )


def mine_templates(
    lines: DataFrame, min_share: float = 0.1, min_coverage: float = 0.85
) -> DataFrame:
    """Cluster the output of `find_unparsed_lines` into templates, most frequent first. Each line is counted once.

    Messages are initially grouped by process and token count. Groups are split by the first token, if it is
    constant, then by all constant tokens; a final pass finds tokens that are constant only within a subgroup.
    `process` is null for lines without a syslog header.
    """
    process = col("parts")[0].alias("process")
    message = _mask_variables(col("parts")[1]).alias("message")
    message_counts = store(
        evaluate_once(
            lines, parts=extract_groups(col("line"), _SYSLOG_HEADER_PATTERN, 2)
        )
        .groupBy(process, message)
        .agg(
            count("*").alias("lines"),
            count_if(col("source") == "auth").alias("auth_lines"),
            F.min("line").alias("example"),
        ),
        lines=F.sum("lines"),
    )
    tokens = split("message", " ")
    messages = message_counts.rows.withColumn(
        "group", xxhash64("process", size(tokens))
    )
    messages = materialize(
        _refine_templates(messages, F.slice(tokens, 1, 1), min_share / 10, min_coverage)
    )
    messages = materialize(_refine_templates(messages, tokens, min_share, min_coverage))
    return (
        _refine_templates(messages, tokens, min_share, min_coverage)
        .groupBy(nullif(col("process"), lit("")).alias("process"), "template")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("auth_lines").alias("auth_lines"),
            F.sum(col("lines") - col("auth_lines")).alias("system_lines"),
            (F.sum("lines") / (message_counts.totals["lines"] or 1)).alias("share"),
            F.min("example").alias("example"),
        )
        .orderBy(desc("lines"), "process", "template")
    )
