"""Tests for source mixing: exact checks of the Poisson inverse CDF and statistical checks of source proportions."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, repeat, spark_partition_id, when

from tests.llm.support import (
    NO_BROADCAST_CONF,
    create_documents_df,
    preserves_conflicting_columns,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnrisk.llm.mixing import mix_sources, poisson_quantile
from txnrisk.llm.queries import source_mixture
from txnrisk.session import overridden


def skewed(spark):
    """Create a skewed corpus: 16,000 short texts in one source, 3,000 longer in another, 1,000 with a null source."""
    source = when(col("id") < 16_000, "big").when(col("id") < 19_000, "small")
    text = repeat(lit("é"), when(source == "small", 12).otherwise(4))
    return spark.range(20_000).select(
        col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def count_chars_by_source(df):
    return dict(map(tuple, df.groupBy("source").agg(F.sum(length("text"))).collect()))


def test_poisson_quantile_matches_reference(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (mean, p)
        for mean in (1e-9, 0.3, 1.0, 7.5, 2000.0)
        for p in (1e-12, 0.1, 0.5, 0.9, 1 - 1e-7)
    ]
    input_df = spark.createDataFrame(cases, "mean double, share double")
    actual_df = input_df.select(poisson_quantile(col("mean"), col("share")))
    assert [row[0] for row in actual_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


@pytest.mark.parametrize(
    ("weights", "shares"),
    [
        ({"big": 1, None: 3, "absent": 5}, {"big": 0.25, None: 0.75}),
        (0, {"big": 1 / 3, "small": 1 / 3, None: 1 / 3}),
        (0.5, {"big": 4 / 8, "small": 3 / 8, None: 1 / 8}),
    ],
)
def test_source_proportions_match_weights(spark, weights, shares):
    expected = {source: share * 2 * 104_000 for source, share in shares.items()}
    assert count_chars_by_source(
        mix_sources(skewed(spark), weights, epochs=2)
    ) == pytest.approx(expected, rel=0.04)


def test_sample_counts_are_poisson_and_partitions_are_balanced(spark):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = collect_rows(
            mix_sources(skewed(spark), 1).withColumn("task", spark_partition_id())
        )
    assert len({(row["doc_id"], row["copy"]) for row in rows}) == len(rows)
    count_histogram = Counter(Counter(row["doc_id"] for row in rows).values())
    assert [count_histogram[k] for k in (1, 2, 3)] == pytest.approx(
        [20_000 / math.e / k for k in (1, 2, 6)], rel=0.08
    )
    partition_counts = Counter(row["task"] for row in rows)
    assert max(partition_counts.values()) < 1.15 * len(rows) / 8
    assert 0.7 < sum(row["source"] == "big" for row in rows[:300]) / 300 < 0.9


def test_sample_depends_on_seed_but_not_partitioning_or_join_strategy(spark):
    docs = skewed(spark).filter("doc_id % 20 = 0")
    baseline = collect_rows(mix_sources(docs))
    with overridden(spark, NO_BROADCAST_CONF):
        assert_same_rows(mix_sources(docs.repartition(3)), baseline)
    assert {row["doc_id"] for row in collect_rows(mix_sources(docs, seed=1))} != {
        row["doc_id"] for row in baseline
    }


def test_handles_edge_case_rows(spark):
    expected = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x" * 100_000, "a"),
        (None, "no id", None),
        (4, "twice", "b"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*expected, expected[-1], (5, "", "blank")], "source"
        ),
        "copy",
        "shuffle_key",
    )
    rows = collect_rows(mix_sources(docs, 1, epochs=20))
    assert {(row["doc_id"], row["text"], row["source"]) for row in rows} == set(
        expected
    )
    assert set(Counter(row["copy"] for row in rows if row["doc_id"] == 4).values()) == {
        2
    }
    assert preserves_conflicting_columns(rows)
    assert (
        mix_sources(docs, {"a": 0}).count()
        == mix_sources(create_documents_df(spark, [], "source")).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})


def test_mixes_stored_documents_without_python_udf(spark, medium_dir):
    mixed_df = source_mixture(spark, medium_dir)
    assert mixed_df.count() == pytest.approx(1000, rel=0.12)
    assert not uses_python_udf(mixed_df)
