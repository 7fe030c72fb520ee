"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document gets a
sampling key (an exponential variate divided by its quality weight), and documents are selected in key order until the
budget is used. This reduces to one cutoff key per source, so texts are never sorted or shuffled. Only built-in Spark
functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from quotemill.llm.frames import Scratch, store, deterministic_uniform, temp_column_name
from quotemill.llm.words import WORD_PATTERN

MAX_BROADCAST_SOURCES = 100_000
# Chosen so that a source has about as many key buckets (slots) as there are documents in its largest bucket.
SLOT_WIDTH = 5
# Quality weights are clamped to this range. Missing weights default to the minimum.
LEAST_QUALITY, GREATEST_QUALITY = 1e-9, 1e9


def word_count(text: Column | str = "text") -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def prose_weight(text: Column | str = "text") -> Column:
    """Return a heuristic quality weight: 1 for plain prose, decreasing with the share of uppercase and symbols."""
    plain_bytes = octet_length(regexp_replace(text, r"[A-Z!#$%&*+<=>@^_|~]+", ""))
    return F.pow(try_divide(plain_bytes, octet_length(text)), 8)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    sorted_sources = (
        documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    )
    partitioned_sources = store(
        sorted_sources.select("source", spark_partition_id().alias("range")), "sources"
    )
    # Number rows within each range partition, so the global window only processes one row per partition.
    partition_offsets = (
        partitioned_sources.groupBy("range")
        .count()
        .withColumn("before", _exclusive_prefix_sum("count", Window.orderBy("range")))
    )
    local_index = (
        row_number().over(Window.partitionBy("range").orderBy(asc_nulls_last("source")))
        - 1
    )
    weights = lit([float(weight) for weight in pattern])
    weight_index = ((col("before") + local_index) % len(pattern)).cast("int")
    return partitioned_sources.join(partition_offsets, "range").select(
        "source", weights[weight_index].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 4,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    output: str = "mix",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is ``budget_ratio`` times the corpus size, allocated in proportion to the ``weight`` of each ``source``
    in ``weights``. Targets are capped at ``max_epochs`` times the source size; the excess is redistributed by weight.
    ``size`` defaults to :func:`word_count`. ``quality`` is the sampling weight for the partial epoch and defaults to
    :func:`prose_weight`. Documents are never split, so a source can miss its target by up to half a document.

    ``output`` contains ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size). Null is
    treated as a regular source. Sources with no positive weight or no words contribute nothing. Null and empty texts
    have size 0. The random draw depends only on the seed, ID and text, so reruns are deterministic and rows with the
    same ID and text are sampled as one larger document.
    """
    size = greatest(word_count() if size is None else size.cast("long"), lit(0))
    quality = nanvl(
        (prose_weight() if quality is None else quality).cast("double"), lit(0.0)
    )
    clamped_quality = least(
        greatest(quality, lit(LEAST_QUALITY)), lit(GREATEST_QUALITY)
    )
    sampling_key = (
        -log(deterministic_uniform(lit(seed), "doc_id", "text")) / clamped_quality
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source")

    with Scratch(documents.sparkSession, "mixing") as scratch:
        candidates = scratch.store(
            documents.select(
                source_key.alias("source"),
                size.alias("size"),
                sampling_key.alias("key"),
            )
        )
        source_weights = weights.groupBy(source_key.alias("source")).agg(
            F.max(col("weight").cast("double")).alias("weight")
        )
        source_stats = scratch.store(_compute_source_stats(candidates, source_weights))
        n_sources, n_documents = source_stats.agg(
            count("*"), F.sum("documents")
        ).first()
        targets = _with_targets(source_stats, budget_ratio, max_epochs)
        quotas = store(
            _with_cutoffs(targets, candidates, n_documents or 0), "mix-quotas"
        )

    join_key = temp_column_name()
    quota_col = temp_column_name()
    size_col = temp_column_name()
    lookup = quotas.select(
        "source", struct("source_size", "target", "epochs", "cutoff")
    ).toDF(join_key, quota_col)
    if n_sources <= MAX_BROADCAST_SOURCES:
        lookup = broadcast(lookup)
    copies = (
        col(f"{quota_col}.epochs")
        + when(sampling_key <= col(f"{quota_col}.cutoff"), 1).otherwise(0)
    ).cast("int")
    output_fields = [
        col(size_col).alias("size"),
        f"{quota_col}.source_size",
        f"{quota_col}.target",
    ]
    mix_struct = struct(*output_fields, copies.alias("copies"))
    joined = (
        documents.withColumns({join_key: source_key, size_col: size})
        .join(lookup, join_key)
        .withColumn(quota_col, mix_struct)
    )
    sampled_size = col(f"{quota_col}.copies") * col(size_col)
    return joined.withColumn(
        output, col(quota_col).withField("taken", sampled_size)
    ).drop(join_key, quota_col, size_col)


def repeat_documents(documents: DataFrame, mix_col: str = "mix") -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a 1-based ``epoch`` column."""
    epochs = transform(
        array_repeat(lit(1), col(f"{mix_col}.copies")),
        lambda start, index: start + index,
    )
    return documents.withColumn("epoch", explode(epochs)).drop(mix_col)


def _exclusive_prefix_sum(column: str, window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _compute_source_stats(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    totals = candidates.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    is_valid = (col("weight") > 0) & (col("weight") < math.inf)
    return totals.join(weights, "source", "left").withColumn(
        "weight", when(is_valid, col("weight")).otherwise(0.0)
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Add targets by water-filling: raise the size per unit weight until the uncapped sources absorb the excess."""
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= limit)
        remaining_budget = budget_ratio * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(weight * level, limit)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "rest": target - epochs * col("source_size"),
        }
    )


def _with_cutoffs(
    sources: DataFrame, candidates: DataFrame, n_documents: int
) -> DataFrame:
    """Add ``cutoff``, the largest sampling key selected for each source's partial epoch, or null if there is none.

    Sizes are prefix-summed in two stages: across key buckets (``slot``), then within the bucket where the budget runs
    out. For n documents, both buckets per source and documents per bucket are O(sqrt(n)), and documents are never
    partitioned by source alone.
    """
    bucketed = candidates.withColumn(
        "slot", floor(log("key") * math.sqrt(n_documents) / SLOT_WIDTH)
    )
    buckets = bucketed.groupBy("source", "slot").agg(
        F.sum("size").alias("size"), F.max("key").alias("key")
    )
    remaining_budget = col("rest") - _exclusive_prefix_sum(
        "size", Window.partitionBy("source").orderBy("slot")
    )
    eligible_buckets = (
        buckets.join(sources.select("source", "rest"), "source")
        .withColumn("left", remaining_budget)
        .filter("left > 0")
    )

    boundary_buckets = eligible_buckets.filter("left <= size").select(
        "source", "slot", "left"
    )
    key_sizes = bucketed.groupBy("source", "slot", "key").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        _exclusive_prefix_sum(
            "size", Window.partitionBy("source", "slot").orderBy("key")
        )
        + col("size") / 2
    )
    within_budget = (
        key_sizes.join(boundary_buckets, ["source", "slot"])
        .withColumn("middle", midpoint)
        .filter("middle <= left")
    )
    selected_keys = (
        eligible_buckets.filter("left > size")
        .select("source", "key")
        .union(within_budget.select("source", "key"))
    )
    return sources.join(
        selected_keys.groupBy("source").agg(F.max("key").alias("cutoff")),
        "source",
        "left",
    )
