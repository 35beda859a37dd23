"""Mix sources to target weights using Poisson resampling.

Sources smaller than their target size are upsampled, and larger ones are downsampled. One step handles both:
each document's copy count is drawn from a Poisson distribution whose mean is its source's sampling rate.
The draw is derived from a hash of the document, so the mix is deterministic across reruns and task retries.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.llm.arrays import let, prefix_sums
from shelfsearch.llm.rows import text_or_empty
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.scratch import materialize_with_metric
from shelfsearch.plans.sizing import get_shuffle_partitions

# Counts further from the mean than this many standard deviations are too unlikely for a 53-bit draw to hit.
_POISSON_TAIL_WIDTH = 12
_DRAW_BITS = 53
# Documents with a sampling rate above this are repartitioned in chunks of this many copies before being exploded.
_RUN = 16


class MixConfig(NamedTuple):
    """Target composition and size of the mix.

    ``weights`` gives each source's relative share of the bytes and need not be normalized; the key ``None``
    matches rows with a null source. Unlisted sources are dropped, and keys not found in the corpus are ignored.
    Without ``weights``, a source's weight is its size to the power ``1 / temperature``, which upweights small
    sources. The expected size of the mix is ``epochs`` times the corpus size.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0


def compute_sampling_rates(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``(source, n_bytes, target_share, rate)``. A document's size is its UTF-8 bytes plus one separator byte."""
    if (
        config.temperature <= 0
        or config.epochs < 0
        or any(weight < 0 for weight in (config.weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and weights and epochs must not be negative."
        )
    sizes_df = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("n_bytes")
    )
    sizes_df, totals = materialize_with_metric(
        sizes_df.withColumn("weight", _source_weight(config)),
        F.array(F.sum("weight"), F.sum("n_bytes").cast("double")),
    )
    total_weight, total_bytes = (value or 1.0 for value in totals)
    share = F.col("weight") / total_weight
    rate = share * config.epochs * total_bytes / F.col("n_bytes")
    return sizes_df.select(
        "source", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def replicate(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample ``docs`` and return one row per copy: ``(row, rate, n_copies, copy_no, shuffle_key)``.

    ``docs`` must have ``doc_id``, ``text`` and ``source`` columns; ``row`` is a struct of all input columns. Copies
    are numbered from 0 and each has its own ``shuffle_key``, by which the result is globally sorted.

    Null text is treated as empty, and a null source as a separate source. Rows with the same id and text get the
    same draw, so their copies tie in the sort order. Returns no rows if the input is empty or all weights are zero.
    """
    rates_df = compute_sampling_rates(docs, config).filter(F.col("rate") > 0)
    join_key = F.struct("source").alias("group")
    cdf_df, max_rate = materialize_with_metric(
        rates_df.select(join_key, "rate", *_poisson_cdf_table(F.col("rate"))),
        F.max("rate"),
    )

    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot")
    joined_df = skew_aware_join(
        docs.select(F.struct("*").alias("row"), join_key, doc_hash),
        cdf_df,
        "group",
        spread_by="lot",
    )
    uniform_draw = F.shiftrightunsigned("lot", 64 - _DRAW_BITS) / 2**_DRAW_BITS
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform_draw)
    )
    copy_counts_df = joined_df.select("row", "rate", "lot", n_copies.alias("n_copies"))

    chunks_df = copy_counts_df.withColumn(
        "first", F.explode(_range_array(F.lit(0), F.col("n_copies"), _RUN))
    )
    if max_rate > _RUN:
        is_high_rate = F.col("rate") > _RUN
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        chunks_df = chunks_df.filter(~is_high_rate).unionByName(
            chunks_df.filter(is_high_rate).repartition(n_partitions, "lot", "first")
        )
    copy_numbers = _range_array(
        F.col("first"), F.least("n_copies", F.col("first") + _RUN)
    )
    copies_df = chunks_df.withColumn("copy_no", F.explode(copy_numbers))
    shuffle_key = F.xxhash64("lot", "copy_no").alias("shuffle_key")
    return copies_df.select("row", "rate", "n_copies", "copy_no", shuffle_key).orderBy(
        "shuffle_key"
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows from ``replicate`` in shuffled order, with only the columns of ``docs``."""
    return replicate(docs, config).select("row.*")


def _source_weight(config: MixConfig) -> Column:
    if config.weights is None:
        return F.col("n_bytes") ** (1 / config.temperature)
    weights = {
        source: float(weight)
        for source, weight in config.weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit([*weights]).cast("array<string>"),
        F.lit([*weights.values()]).cast("array<double>"),
    )
    mapped_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(config.weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _poisson_cdf_table(rate: Column) -> tuple[Column, Column]:
    """Return the minimum copy count (``fewest``) and the Poisson CDF starting at that count (``cumulative``).

    Uses the recurrence ``P(k) = P(k - 1) * rate / k``. The ratios are accumulated in log space and normalized at
    the end, because ``exp(-rate)`` would underflow for a large rate.
    """
    tail_width = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - tail_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count, F.ceil(rate + tail_width)),
        lambda count: F.when(count > min_count, F.log(rate / count)).otherwise(0),
    )
    unnormalized_cdf = prefix_sums(
        F.transform(prefix_sums(log_ratios), lambda log_prob: F.exp(log_prob))
    )
    cdf = let(
        unnormalized_cdf,
        lambda values: F.transform(values, lambda x: x / F.element_at(values, -1)),
    )
    return min_count.alias("fewest"), cdf.alias("cumulative")


def _range_array(start: Column, stop: Column, step: int = 1) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1, F.lit(step)))
