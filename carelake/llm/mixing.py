"""Corpus mixing: upsample and downsample documents to match target source weights.

If a source's target is 1.4 times its size, every document gets one guaranteed copy. The remaining 0.4 is a Pareto
sample (Rosén, "On sampling with probability proportional to size", 1997): each document has an inclusion probability
and a uniform draw, and those with the lowest ratio of draw odds to inclusion odds are selected. Unlike independent
Bernoulli trials, this fixes the sample size: a source misses its target by at most half a document.

To avoid a full sort, each source's rank range is split into about sqrt(n) slices. Cumulative slice sizes locate the
slice containing the cutoff, and only that slice is sorted. The resulting plan has one row per source, from which each
document's copy count is computed independently. The implementation uses only built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup
from carelake.llm.cluster import saved

WORD_COUNT_EXPR = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"

# log2(preference) is quantized to multiples of 1 / _STEPS and clamped to [-_DOUBLINGS, _DOUBLINGS], which bounds the
# number of distinct preferences per source.
_STEPS, _DOUBLINGS = 16, 64


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``total`` times the corpus size, with at most ``max_copies`` of each document.

    ``size`` and ``preference`` are SQL expressions over a document. Within a source, the probability of an extra copy
    is proportional to the preference, capped at 1. The preference defaults to the size; ``"1"`` samples uniformly.
    With a size of ``"1"``, targets are document counts. Changing ``seed`` produces a different sample.
    """

    total: float = 1.5
    max_copies: int = 2
    size: str = WORD_COUNT_EXPR
    preference: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total < 0 or self.max_copies < 1:
            raise ValueError(
                "The total must not be negative, and at least one copy must be allowed."
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.array(*(F.lit(float(weight)) for weight in weight_cycle)),
        source_index % len(weight_cycle),
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each row in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (size times copies), ``copies``,
    ``source`` and the ``inclusion`` probability. The mix is divided among sources in proportion to ``weights``, given
    as ``(source, weight)``; any shortfall in one source is redistributed proportionally among the others.

    Null is a valid source. Sources without a positive weight get no copies, and multiple weights for a source are
    summed. Null or empty text has size 0 and gets no copies. Documents without a positive preference are sampled last.
    Rows with the same id, source and text all count and get the same number of copies; null is a valid id. Other
    columns are ignored, empty input returns no rows, and the result is independent of partitioning and row order.
    """
    sampling_inputs = saved(_with_sampling_inputs(docs, F.col("doc_id"), config))
    allocated = _with_copies(
        sampling_inputs, _build_sampling_plan(sampling_inputs, weights, config)
    )
    return allocated.selectExpr(
        "row AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "inclusion",
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, replicating each row with all its columns according to :func:`allocate_copies`."""
    sampling_inputs = _with_sampling_inputs(docs, F.struct("*"), config)
    allocated = _with_copies(
        sampling_inputs,
        _build_sampling_plan(saved(sampling_inputs.drop("row")), weights, config),
    )
    return allocated.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _with_sampling_inputs(docs: DataFrame, row: Column, config: MixConfig) -> DataFrame:
    """Select ``row`` with the document's ``source``, ``size``, ``preference`` and a uniform ``draw`` in (0, 1)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    sampling_inputs = docs.select(
        row.alias("row"),
        "source",
        F.greatest(F.expr(config.size).cast("long"), F.lit(0)).alias("size"),
        F.expr(config.preference or "NULL").cast("double").alias("preference"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    )
    log_preference = F.nanvl(
        F.log2("preference" if config.preference else "size"), F.lit(None)
    )
    clamped_log = F.least(
        F.greatest(log_preference, F.lit(-_DOUBLINGS)), F.lit(_DOUBLINGS)
    )
    return sampling_inputs.withColumn(
        "preference", F.pow(2.0, F.rint(clamped_log * _STEPS) / _STEPS)
    )


def _build_sampling_plan(
    sampling_inputs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with its ``target``, guaranteed copies (``whole``) and Pareto rank cutoff."""
    preference_groups = saved(
        sampling_inputs.groupBy("source", "preference").agg(
            F.sum("size").alias("room"), F.count("*").alias("rows")
        )
    )
    with_targets = join_lookup(
        preference_groups,
        _compute_source_targets(preference_groups, weights, config),
        ["source"],
    )
    with_level = _with_water_fill_level(
        with_targets.withColumn("weight", F.expr("room * preference")),
        ["source"],
        F.col("remainder"),
    )
    source_params = saved(
        with_level.drop("preference", "room", "rows", "weight").dropDuplicates(
            ["source"]
        )
    )

    ranked = _with_pareto_rank(sampling_inputs, source_params)
    slice_sizes = ranked.groupBy("source", "remainder", "slice").agg(
        F.sum("size").alias("size")
    )
    with_shortfall = slice_sizes.withColumn(
        "missing", F.col("remainder") - _preceding_size_sum("slice")
    )
    cutoff_slices = saved(
        with_shortfall.where("missing > 0 AND missing <= size").select(
            "source", "slice", "missing"
        )
    )

    cutoff_slice_rows = join_lookup(ranked, cutoff_slices, ["source", "slice"])
    rank_sizes = cutoff_slice_rows.groupBy("source", "slice", "missing", "rank").agg(
        F.sum("size").alias("size")
    )
    flagged_ranks = rank_sizes.withColumn(
        "brings_nearer",
        _preceding_size_sum("rank") + F.col("size") / 2 <= F.col("missing"),
    )
    cutoffs = flagged_ranks.groupBy("source", F.col("slice").alias("last_slice")).agg(
        F.max(F.when(F.col("brings_nearer"), F.col("rank"))).alias("last_rank")
    )
    return saved(join_lookup(source_params, cutoffs, ["source"], "left"))


def _compute_source_targets(
    preference_groups: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole`` copies and a ``remainder``.

    The unpartitioned windows process only one row per source.
    """
    source_sizes = preference_groups.groupBy("source").agg(
        F.sum("room").alias("source_size"), F.sum("rows").alias("rows")
    )
    valid_weights = (
        weights.where("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = join_lookup(source_sizes, valid_weights, ["source"], "left").withColumns(
        {
            "weight": F.zeroifnull("weight").cast("double"),
            "room": F.when(F.isnull("weight"), 0).otherwise(
                F.col("source_size") * config.max_copies
            ),
        }
    )
    with_level = _with_water_fill_level(
        sources,
        [],
        F.sum("source_size").over(Window.partitionBy()) * float(config.total),
    )
    return (
        with_level.withColumn("target", F.expr("least(double(room), level * weight)"))
        .withColumn("whole", F.expr("int(floor(target / greatest(source_size, 1)))"))
        .withColumns(
            {
                "remainder": F.expr("target - whole * source_size"),
                "slices": F.ceil(F.sqrt("rows")),
            }
        )
        .select("source", "source_size", "target", "whole", "remainder", "slices")
    )


def _with_water_fill_level(
    df: DataFrame, group_cols: Sequence[str], budget: Column
) -> DataFrame:
    """Add the water-filling ``level`` at which ``least(room, level * weight)`` sums to ``budget`` in each group.

    Rows saturate in order of ``room / weight``. Each row yields a candidate level by assuming that only the rows before
    it are saturated. One candidate is exact and the others are too low, so taking the maximum avoids iterating.
    """
    group_window = Window.partitionBy(*group_cols)
    unsaturated_window = group_window.orderBy(F.try_divide("room", "weight").desc())
    saturated_capacity = F.sum("room").over(group_window) - F.sum("room").over(
        unsaturated_window
    )
    candidate_levels = df.withColumn(
        "level",
        F.try_divide(
            budget - saturated_capacity, F.sum("weight").over(unsaturated_window)
        ),
    )
    return candidate_levels.withColumn(
        "level", F.greatest(F.max("level").over(group_window), F.lit(0.0))
    )


def _with_pareto_rank(
    sampling_inputs: DataFrame, source_params: DataFrame
) -> DataFrame:
    """Add the Pareto ``rank`` and its ``slice``. The odds ratio q is stored as q / (1 + q), which is always finite."""
    return (
        join_lookup(sampling_inputs, source_params, ["source"])
        .withColumn(
            "inclusion", F.expr("if(size > 0, least(1d, level * preference), 0d)")
        )
        .withColumn(
            "rank",
            F.expr(
                "draw * (1 - inclusion) / (draw * (1 - inclusion) + inclusion * (1 - draw))"
            ),
        )
        .withColumn("slice", F.expr("floor(rank * slices)"))
    )


def _with_copies(sampling_inputs: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.expr(
        "if(size > 0, whole + int((slice < last_slice OR rank <= last_rank) IS TRUE), 0)"
    )
    return _with_pareto_rank(sampling_inputs, plan).withColumn("copies", copies)


def _preceding_size_sum(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "size"
    )
