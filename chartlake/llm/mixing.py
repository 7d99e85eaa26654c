"""Mix sources to target weights using Pareto order sampling, implemented entirely in Spark SQL.

A source with sampling rate r contributes floor(r) guaranteed copies of every document. The remainder is sampled
following Rosén, "On sampling with probability proportional to size" (1997): a document with inclusion
probability p gets a uniform draw u and is ranked by odds(u) / odds(p), and the lowest ranks fill a fixed quota.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from chartlake.llm.corpus import pack_rows, unpack_rows, word_count
from chartlake.operators.frames import lookup_join, sum_or_zero
from chartlake.operators.ordering import scan
from chartlake.session import as_scratch_table


@dataclass(frozen=True)
class MixConfig:
    """Settings for the size of the mix and for sampling the remainder left after guaranteed copies.

    Attributes:
        budget: target word count of the mix, as a multiple of the corpus word count.
        max_copies: maximum copies per document. Also caps each source's target at this multiple of its size.
        stub_words: documents much shorter than this are less likely to be sampled than longer ones.
            Set to 0 to sample uniformly within each source.
        quota_in: unit of the sample quota. With `words`, a source deviates from its target by at
            most half a document. With `documents`, it meets the target only in expectation.
        seed: random seed. The same seed produces the same mix regardless of row order or partitioning.
    """

    budget: float = 1.5
    max_copies: int = 2
    stub_words: int = 200
    quota_in: Literal["words", "documents"] = "words"
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the copy count for each row of `docs` (`doc_id`, `source`, `text`), given a `weight` per `source`.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`, `source`,
    `copies`, and `inclusion`, the probability of one extra copy beyond the guaranteed ones.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Null and empty texts have size 0 and are never selected. Rows with the same
    id, source and text all count, but share one random draw and are selected or skipped together. Null ids are
    allowed, other columns are ignored, and empty input returns no rows. Documents are never truncated, so a source
    can deviate from its target by up to the length of its longest document.
    """
    doc_sizes = as_scratch_table(
        docs.select("doc_id", "source", "text")
        .withColumns(_sampling_columns(config))
        .drop("text")
    )
    return _with_copy_counts(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), config
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "inclusion",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of `docs` according to `plan_mix`, adding or replacing a 1-based `copy_no` column."""
    packed_docs = pack_rows(docs, **_sampling_columns(config))
    sampling_plan = _build_sampling_plan(
        as_scratch_table(packed_docs.drop("row")), weights, config
    )
    copies = _with_copy_counts(packed_docs, sampling_plan, config).selectExpr(
        "row", "posexplode(array_repeat(true, int(copies)))"
    )
    return unpack_rows(copies, copy_no=col("pos") + 1)


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, in code point order with null last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    numbered_sources = scan(sources, [], ["unnamed", "source"], sums={"number": lit(1)})
    index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_sources.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), index).alias("weight"),
    )


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), "source", "doc_id", "text"), 12
    )
    return {
        "source": col("source"),
        "size": word_count("text"),
        "draw": (hash_bits + 0.5) / 2**52,
    }


def _length_factor(config: MixConfig) -> Column:
    """Return a factor that is 0 for a document with no words and approaches 1 for long documents."""
    return col("size") / greatest(col("size") + config.stub_words, lit(1))


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with the parameters needed to compute each document's copy count."""
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        try_divide(
            F.sum(floor(col("size") * _length_factor(config) * 1000)) / 1000,
            F.sum("size"),
        ).alias("fullness"),
        ceil(sqrt(count("*"))).alias("bins"),
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = as_scratch_table(
        lookup_join(sources, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    sources = sources.withColumn("target", _allocate_budget(sources, config))
    return as_scratch_table(
        lookup_join(
            sources,
            _find_rank_cutoffs(_ranked(doc_sizes, sources, config), config),
            ["source"],
            "left",
        )
    )


def _allocate_budget(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate the word budget by weight, redistributing the excess until no more sources reach their cap."""
    capacity = col("source_size") * config.max_copies
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > capacity
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            count_if(is_capped),
            sum_or_zero(when(is_capped, capacity)),
            sum_or_zero(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return least(col("weight") * words_per_weight, capacity)
        words_per_weight = (
            config.budget * total_words - capped_words
        ) / uncapped_weight
        prev_capped_count = capped_count


def _ranked(doc_sizes: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `certain` (guaranteed copies), `inclusion` (extra copy probability) and, if that is positive, Pareto `rank`."""

    def odds(probability: Column) -> Column:
        return try_divide(probability, 1 - probability)

    rate = when(col("size") > 0, try_divide("target", "source_size")).otherwise(0.0)
    remainder = col("rest")
    inclusion = col("inclusion")
    # The length adjustment has a word-weighted mean of zero per source, so the expected word count stays on target.
    adjusted_probability = remainder + remainder * (1 - remainder) * (
        _length_factor(config) - zeroifnull("fullness")
    )
    # odds(remainder) is constant within a source, so it centres the ranks on 1 without changing their order.
    rank = try_divide(odds(col("draw")), odds(inclusion)) * odds(remainder)
    doc_rates = lookup_join(doc_sizes, sources, ["source"]).withColumns(
        {"certain": floor(rate), "rest": rate - floor(rate)}
    )
    return doc_rates.withColumn("inclusion", adjusted_probability).withColumn(
        "rank", rank
    )


def _find_rank_cutoffs(ranked_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Find each source's inclusive cutoff, `last_rank`. A document is sampled if at least half of it fits the quota.

    To avoid sorting a whole source, its n ranks are aggregated into sqrt(n) bins of similar size, and only the
    bin in which the quota is reached is sorted.
    """

    def sum_preceding_amounts(order_col: str) -> Column:
        return F.sum("amount").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("amount")

    amount = col("size") if config.quota_in == "words" else lit(1)
    candidates = ranked_docs.filter("rank IS NOT NULL").select(
        "source",
        "rank",
        expr("floor(bins * rank / (1 + rank)) AS bin"),
        amount.alias("amount"),
        (amount * col("inclusion")).cast("decimal(24, 6)").alias("expected"),
    )
    cutoff_bins = as_scratch_table(
        candidates.groupBy("source", "bin")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("expected").alias("expected"),
            F.max("rank").alias("highest"),
        )
        .withColumn(
            "quota",
            F.sum("expected").over(Window.partitionBy("source"))
            - sum_preceding_amounts("bin"),
        )
        .withColumn(
            "rank_before",
            lag("highest").over(Window.partitionBy("source").orderBy("bin")),
        )
        .withColumn(
            "is_last",
            isnull(lead("bin").over(Window.partitionBy("source").orderBy("bin"))),
        )
        .filter("quota > 0 AND (quota <= amount OR is_last)")
        .select("source", "bin", "quota", "rank_before")
    )
    return (
        lookup_join(candidates, cutoff_bins, ["source", "bin"])
        .groupBy("source", "quota", "rank_before", "rank")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "fits", sum_preceding_amounts("rank") + col("amount") / 2 <= col("quota")
        )
        .groupBy("source")
        .agg(expr("max(if(fits, rank, rank_before)) AS last_rank"))
    )


def _with_copy_counts(
    doc_sizes: DataFrame, sampling_plan: DataFrame, config: MixConfig
) -> DataFrame:
    return _ranked(doc_sizes, sampling_plan, config).withColumn(
        "copies", expr("certain + if(rank <= last_rank, 1, 0)")
    )
