"""Tests that hot keys are split into balanced segments without affecting results."""

from collections import Counter
from dataclasses import replace

from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, when

from tests import sequential
from tests.samples import make_payment
from tests.support import assert_same_rows, create_df, collect_rows, read_table_rows
from txnrisk.config import RuleSettings
from txnrisk.operators import running
from txnrisk.operators.detection import detect
from txnrisk.operators.folds import Sum
from txnrisk.operators.running import with_position, with_preceding
from txnrisk.operators.segments import (
    MAX_SHARES,
    SEGMENTS_PER_SHARE,
    SHARES_PER_PARTITION,
    Segments,
    SortKey,
    skew_join,
)
from txnrisk.schemas import LONG, STRING, TXN_LOG, build_struct
from txnrisk.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_partitions

ROW_SCHEMA = build_struct(key=STRING, text=STRING, seq=LONG)

few_examples = hypothesis_settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def test_hot_key_is_split_evenly_despite_skewed_sort_values(spark):
    row_count = 3_000_000
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 50_000)
    df = spark.range(row_count).select(
        key.alias("key"), exp(col("id") / 1e5).alias("position")
    )
    segments = Segments.plan(df, ["key"], ["position"])
    segment_sizes_df = df.groupBy("key", segments.number().alias("segment")).count()
    target_size = row_count / (SHARES_PER_PARTITION * get_shuffle_partitions(spark))
    assert segment_sizes_df.agg(F.max("count")).first()[0] < 2.5 * target_size
    assert segment_sizes_df.filter("key <> -1 AND segment <> 0").isEmpty()


def test_uniformly_distributed_keys_are_not_split(spark):
    assert not Segments.plan(
        spark.range(500_000).withColumn("key", col("id") % 5000), ["key"], ["id"]
    ).cuts


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "", None]), st.none() | st.text(max_size=2)
        ),
        min_size=12,
    )
)
def test_row_numbers_respect_mixed_sort_directions_with_nulls_last(
    spark, fine_grained, pairs
):
    rows = [
        {"key": key, "text": text, "seq": seq} for seq, (key, text) in enumerate(pairs)
    ]
    df = create_df(spark, rows, ROW_SCHEMA)
    segments = Segments.plan(df, ["key"], [SortKey("text", descending=True), "seq"])
    numbered_df = with_position(df, segments, "position")
    counts_by_key = Counter()
    for row in sorted(
        rows,
        key=lambda row: (row["text"] is not None, row["text"] or "", -row["seq"]),
        reverse=True,
    ):
        counts_by_key[row["key"]] += 1
        row["position"] = counts_by_key[row["key"]]
    assert_same_rows(numbered_df, rows)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from("aaab"),
            st.integers(-100, 200),
            st.integers(-5, 50),
            st.sampled_from(["US", "FR"]),
        ),
        min_size=20,
    )
)
def test_detection_on_out_of_order_transactions_matches_sequential_reference(
    spark, fine_grained, txn_specs
):
    txns = [
        make_payment(
            seq, seconds + 10 * seq, cents / 100, account_id=account, country=country
        )
        for seq, (account, seconds, cents, country) in enumerate(txn_specs)
    ]
    settings = RuleSettings(
        velocity_threshold=2,
        window_minutes=1,
        z_threshold=1.2345678,
        max_travel_minutes=1,
    )
    assert_same_rows(
        detect(create_df(spark, txns, TXN_LOG), settings),
        sequential.alerts(txns, settings),
    )


def test_results_are_independent_of_segment_boundaries(spark, fine_grained):
    df = create_df(
        spark,
        [{"key": "hot", "seq": seq} for seq in (1, 2, 40, 41, 42, 97)],
        ROW_SCHEMA,
    )
    initial_state_df = create_df(
        spark,
        [{"key": "hot", "total": 1000}, {"key": "idle", "total": 5}],
        build_struct(key=STRING, total=LONG),
    )
    planned = Segments.plan(
        create_df(
            spark, [{"key": "hot", "seq": seq} for seq in range(100)], ROW_SCHEMA
        ),
        ["key"],
        ["seq"],
    )
    for segments in (
        planned,
        replace(planned, cuts=planned.cuts[::-1]),
        replace(planned, cuts=()),
    ):
        totals_df = with_preceding(
            df, segments, {"total": Sum("seq")}, start=initial_state_df
        ).orderBy("seq")
        assert [row["total"] for row in collect_rows(totals_df)] == [
            1000,
            1001,
            1003,
            1043,
            1084,
            1126,
        ]


def test_row_numbers_are_correct_at_max_segment_count(spark, fine_grained):
    df = spark.range(400_000)
    with overridden(
        spark, {SHUFFLE_PARTITIONS: str(MAX_SHARES // SHARES_PER_PARTITION)}
    ):
        segments = Segments.plan(df, [], ["id"])
    assert len(segments.cuts) > 0.95 * MAX_SHARES * SEGMENTS_PER_SHARE
    assert (
        with_position(df, segments, "position").filter("position = id + 1").count()
        == 400_000
    )


def test_blockwise_prefix_scan_does_not_change_alerts(
    spark, odd_dir, fine_grained, monkeypatch
):
    monkeypatch.setattr(running, "SCAN_BLOCK", 3)
    txns = read_table_rows(odd_dir, "txn_log")
    assert_same_rows(detect(create_df(spark, txns, TXN_LOG)), sequential.alerts(txns))


def test_skew_join_matches_regular_join(spark, fine_grained):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 20 + ["cold"]
    df = create_df(
        spark, [{"key": key, "seq": seq} for seq, key in enumerate(keys)], ROW_SCHEMA
    ).drop("text")
    lookup_df = create_df(
        spark,
        [
            {"key": key, "text": str(n)}
            for n, key in enumerate(["hot", "hot", "cold", None])
        ],
        ROW_SCHEMA,
    )
    segments = Segments.plan(df, ["key"], ["seq"])
    assert len(segments.cuts) > 10
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            skew_join(df, lookup_df.drop("seq"), segments, how),
            df.join(lookup_df.drop("seq"), "key", how),
        )
