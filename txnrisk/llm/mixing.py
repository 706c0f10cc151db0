"""Mixing of sources to target weights by Poisson resampling, using only built-in Spark functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.frames import is_broadcastable, salted_join
from txnrisk.session import checkpointed

_UNIFORM_BITS = 52


def _source_key(source: Column) -> Column:
    """Hash `source` to a fixed-width, null-safe join key."""
    return xxhash64(source.cast("string"))


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least `probability`. `mean` must be positive.

    Terms are computed in log space to avoid underflow for a large mean. The search stops where the remaining tail
    probability is too small for a double to distinguish the CDF from one.
    """
    max_count = ceil(mean + 9 * sqrt(mean) + 12).cast("int")

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cdf = acc.below + exp(acc.log_term)
        return when(acc.found.isNotNull(), acc).otherwise(
            struct(
                (acc.log_term + log(mean / (count + 1))).alias("log_term"),
                cdf.alias("below"),
                when(cdf >= probability, count).alias("found"),
            )
        )

    initial = struct(
        (-mean).alias("log_term"),
        lit(0.0).alias("below"),
        lit(None).cast("int").alias("found"),
    )
    return aggregate(
        sequence(lit(0), max_count),
        initial,
        accumulate_cdf,
        lambda acc: coalesce(acc.found, max_count),
    )


def _compute_sampling_rates(
    docs: DataFrame,
    source: str,
    weights: Mapping[str | None, float] | float,
    epochs: float,
) -> DataFrame:
    """Compute the expected copies per document needed for each source's share of characters to match its weight."""
    sizes = docs.groupBy(_source_key(col(source)).alias("source_key")).agg(
        F.sum(length("text")).alias("size")
    )
    sizes = checkpointed(sizes.filter(col("size") > 0))
    if isinstance(weights, Mapping):
        pairs = (
            (_source_key(lit(name)), lit(float(weight)))
            for name, weight in weights.items()
        )
        weight = create_map(*(column for pair in pairs for column in pair))[
            col("source_key")
        ]
    else:
        weight = F.pow("size", lit(float(weights)))
    sizes = sizes.withColumn("weight", weight)
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    rates = sizes.select(
        "source_key", (col("weight") * size_per_weight / col("size")).alias("rate")
    )
    return rates.filter(col("rate") > 0)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
) -> DataFrame:
    """Upsample and downsample `docs` so that each source's expected share of characters matches its target weight.

    `weights` maps sources to weights, which need not sum to one. A single number is treated as an exponent: each
    source is weighted by its size to that power, so 1 preserves the proportions and 0 makes them equal. The expected
    output size is `epochs` times that of `docs`.

    Each document's number of copies is drawn from a hash of `seed`, id and text, by inverting the CDF of a Poisson
    distribution whose mean is the source's sampling rate. Copies are numbered from 0 in `copy`. Each gets a hashed
    `shuffle_key`, used to repartition the rows and sort within partitions, so a large source is spread evenly.
    Sampling is deterministic: a retried task or a rerun produces the same rows.

    A null source is treated as a separate source. Sources with no positive weight or no characters are dropped, and
    the remaining weights are normalised to sum to one. Null and empty texts add nothing to a source's size but are
    sampled like any other; long texts are never truncated. A null id is treated like any other id. Rows with the same
    source, id and text get the same count and keys. Empty input produces empty output.
    """
    weight_values = (
        list(weights.values()) if isinstance(weights, Mapping) else [weights]
    )
    if not weight_values or not all(
        0 <= value < float("inf") for value in (*weight_values, epochs)
    ):
        raise ValueError(
            "give at least one weight; weights and epochs must be finite and not negative"
        )
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    rows = docs.drop("copy", "shuffle_key").select(
        _source_key(col(source)).alias("source_key"),
        row_hash.alias("identity"),
        struct("*").alias("row"),
    )
    rates = _compute_sampling_rates(docs, source, weights, epochs)
    if is_broadcastable(rates):
        rows_with_rates = rows.join(broadcast(rates), "source_key")
    else:
        rows_with_rates = salted_join(rows, rates, ["source_key"], "identity")

    uniform = (
        shiftrightunsigned("identity", 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS
    copy_indices = posexplode(
        array_repeat(lit(0), poisson_quantile(col("rate"), uniform))
    )
    copies = rows_with_rates.select(
        "row", "identity", copy_indices.alias("copy", "filler")
    )
    mixed = copies.select(
        "row.*", "copy", xxhash64("identity", "copy").alias("shuffle_key")
    )
    return mixed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
