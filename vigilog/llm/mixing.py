"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that give each source its target word count, the chosen rates are the closest to 1 in relative
entropy. They have the form min(max_copies, exp(tilt * size)), where `tilt` is the source's variable in the convex dual
problem. Each Newton step is a single aggregation; the Hessian is diagonal because sources share no documents.

A document's copy count depends only on its own row and two per-source parameters, so texts need no shuffle. Per-source
state stays in a DataFrame throughout, regardless of the number of sources.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nullif,
    regexp_count,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from vigilog.llm.documents import (
    WORD_PATTERN,
    doc_id,
    deterministic_uniform,
    text,
    row_struct,
)
from vigilog.operators.frames import sum_if
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import total, with_running_aggregates
from vigilog.sources.scratch import Stored, materialize, store

# Newton's method stops when every source's expected word count is within this relative tolerance of its target.
TOLERANCE = 1e-5

# Tilt magnitude large enough to saturate every sampling rate at 0 or max_copies.
MAX_TILT = 1000.0


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    return get(
        array(*map(lit, weights)), (col("source_rank") % len(weights)).cast("int")
    )


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    weight = lit(default)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def _sampling_columns(seed: int) -> list[Column]:
    """Return `group` (a null-safe source join key, sorting nulls last), `size` (word count) and `lot` (a uniform draw)."""
    source = col("source").cast("string")
    return [
        struct(source.isNull().alias("missing"), source.alias("source")).alias("group"),
        regexp_count(text(), lit(WORD_PATTERN)).cast("long").alias("size"),
        deterministic_uniform(seed, doc_id(), text()).alias("lot"),
    ]


def _allocate_word_targets(
    histogram: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity until all targets fit."""
    sources = histogram.groupBy("group").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        F.min(nullif("size", lit(0))).alias("shortest"),
        F.max("size").alias("longest"),
    )
    rank_agg = {"source_rank": total(lit(1))}
    ranked = with_running_aggregates(
        sources.withColumn("corpus", lit(0)), ["corpus"], ["group"], before=rank_agg
    )
    weighted = materialize(
        ranked.withColumn("source", col("group.source")).withColumn(
            "weight", weight * 1.0
        )
    )

    capacity = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        at_capacity = capacity <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * share - sum_if(at_capacity, capacity)
        next_words_per_weight = weighted.agg(
            try_divide(remaining_budget, sum_if(~at_capacity, "weight"))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return weighted.withColumn(
                "target", least(capacity, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(lit(float(max_copies)), exp(col("tilt") * col("size")))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _initial_tilts(targets: DataFrame, max_copies: int) -> DataFrame:
    """Initialize each tilt, bracketed by the solutions if all documents had the minimum or the maximum size."""
    log_ratio = log(try_divide("target", "source_size"))
    bounds = [try_divide(log_ratio, size) for size in ("shortest", "longest")]
    tilt = (
        when(col("target") <= 0, -MAX_TILT)
        .when(col("target") >= col("source_size") * max_copies, MAX_TILT)
        .otherwise(signum(log_ratio) * sqrt(bounds[0] * bounds[1]))
    )
    bracket = [least(*bounds).alias("low"), greatest(*bounds).alias("high")]
    return targets.select(
        "group", "source_size", "target", tilt.alias("tilt"), *bracket
    )


def _newton_step(histogram: DataFrame, tilts: Stored, max_copies: int) -> Stored:
    """Take one Newton step on the log of each constraint, falling back to bisection if it would leave the bracket."""
    rate = _sampling_rate(max_copies)
    word_count = col("size") * col("count")
    moments = (
        lookup_join(histogram, tilts, ["group"])
        .groupBy("group", "source_size", "target", "tilt", "low", "high")
        .agg(
            F.sum(word_count * rate).alias("expected"),
            sum_if(rate < max_copies, word_count * rate * col("size")).alias(
                "curvature"
            ),
            F.sum(word_count * floor(rate)).alias("certain"),
        )
    )
    tilt = col("tilt")
    expected = col("expected")
    target = col("target")
    converged = F.abs(expected - target) <= TOLERANCE * greatest(target, lit(1.0))
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + log(try_divide(target, expected)) * try_divide(
        expected, "curvature"
    )
    midpoint = signum(tilt) * sqrt(low * high)
    updated_tilts = moments.select(
        "group",
        "source_size",
        "target",
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise(midpoint)
        .alias("tilt"),
        low.alias("low"),
        high.alias("high"),
        (target - col("certain")).alias("shortfall"),
        converged.alias("solved"),
    )
    return store(updated_tilts, unsolved=count_if(~col("solved")))


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> Stored:
    tilts = store(_initial_tilts(targets, max_copies))
    unconverged_count = math.inf
    while unconverged_count:
        previous_tilts = tilts
        tilts = _newton_step(histogram, tilts, max_copies)
        previous_tilts.folder.remove()
        unconverged_count = tilts.totals["unsolved"]
    return tilts


def _pareto_rank(rate: Column) -> Column:
    """Return the Pareto sampling rank (Rosen, 1997). Rates with a larger fractional part tend to sort earlier."""
    fraction = rate - floor(rate)
    return try_divide(col("lot") * (1 - fraction), (1 - col("lot")) * fraction)


def _source_sampling_params(
    doc_sizes: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Return each source's target, tilt and `last_turn`, the last Pareto rank at which rounding up nears the target."""
    histogram = materialize(doc_sizes.groupBy("group", "size").count())
    tilts = _solve_dual(
        histogram,
        _allocate_word_targets(histogram, weight, share, max_copies),
        max_copies,
    )
    words_by_rank = (
        lookup_join(doc_sizes, tilts, ["group"])
        .withColumn("turn", _pareto_rank(_sampling_rate(max_copies)))
        .filter(isnotnull("turn"))
        .groupBy("group", "shortfall", "turn")
        .agg(F.sum("size").alias("words"))
    )
    cutoffs = (
        with_running_aggregates(
            words_by_rank, ["group"], ["turn"], before={"served": total("words")}
        )
        .filter(col("served") + col("words") / 2 <= col("shortfall"))
        .groupBy("group")
        .agg(F.max("turn").alias("last_turn"))
    )
    return tilts.rows.select("group", "source_size", "target", "tilt").join(
        cutoffs, "group", "left"
    )


def _copy_count(max_copies: int) -> Column:
    rate = _sampling_rate(max_copies)
    return (
        floor(rate) + when(_pareto_rank(rate) <= col("last_turn"), 1).otherwise(0)
    ).cast("int")


def mixture_plan(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source, rate, copies) for every row, with sizes in words.

    `share` is the mixture's size as a fraction of the corpus word count. `weight` is an expression over `source` and
    `source_rank`, such as `weights_by_source`. A source's sampled word count differs from its target by at most half
    the size of one of its documents.

    Null is treated as a separate source. Documents with no words get zero copies. Rows with the same id, text and
    source get the same number of copies, and count as one document in that error bound.
    """
    doc_sizes = materialize(docs.select(doc_id(), *_sampling_columns(seed)))
    return lookup_join(
        doc_sizes,
        _source_sampling_params(doc_sizes, weight, share, max_copies),
        ["group"],
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * _copy_count(max_copies)).alias("taken"),
        "group.source",
        _sampling_rate(max_copies).alias("rate"),
        _copy_count(max_copies).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture by repeating each row, with all its columns, as many times as `mixture_plan` specifies."""
    sampling_params = _source_sampling_params(
        materialize(docs.select(*_sampling_columns(seed))), weight, share, max_copies
    )
    docs_with_params = lookup_join(
        docs.select(row_struct(), *_sampling_columns(seed)), sampling_params, ["group"]
    )
    return docs_with_params.select(
        "row", explode(array_repeat(lit(0), _copy_count(max_copies)))
    ).select("row.*")
