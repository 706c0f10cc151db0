"""Tests for streaming jobs under different triggers, failures and restarts."""

import statistics
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from tests import sequential
from tests.samples import DAY, START, make_alert, make_payment, make_profile
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_write_failure,
    create_df,
    write_next_file,
    collect_rows,
    read_table_rows,
)
from txnrisk.config import RULE_NAMES, RuleSettings
from txnrisk.jobs.detection import account_state, detect_load
from txnrisk.operators.folds import Moments
from txnrisk.operators.profiles import profile_history
from txnrisk.operators.validation import rejected_transactions
from txnrisk.plans import live, live_sql
from txnrisk.schemas import ALERT, ALERT_LOG, LONG, PROFILE_LOG, TXN_LOG, build_struct
from txnrisk.session import (
    SHUFFLE_PARTITIONS,
    overridden,
    get_shared_dir,
    get_shuffle_partitions,
)
from txnrisk.sources import replay as replays
from txnrisk.sources.outputs import AppendOnlyLog, KeyedTable, SnapshotTable
from txnrisk.sources.replay import MIN_BATCHES_CONFIG_KEY, Replay, drain
from txnrisk.sources.tables import read_table, stream_files
from txnrisk.streaming import (
    alerts,
    batches,
    detector,
    enrichment,
    monitor,
    supplied,
    traffic,
)
from txnrisk.streaming.state import with_keyed_state


def create_replay(spark, data_dir, table) -> Replay:
    return Replay(read_table(spark, data_dir, table))


def list_data_files(deployment) -> set[Path]:
    return set(Path(deployment.root).rglob("*.parquet"))


@pytest.fixture
def fetched_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent DataFrame count() or collect() call."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return plans


@pytest.mark.parametrize(
    "trigger", [{"availableNow": True}, {"processingTime": "0 seconds"}]
)
def test_detector_matches_sequential_reference_across_micro_batches(
    spark, odd_dir, deployment, tmp_path, trigger
):
    txn_rows = read_table_rows(odd_dir, "txn_log")
    for start, end in [(0, 1), (1, 302), (302, 304), (304, 650), (650, None)]:
        write_next_file(tmp_path / "inbox", txn_rows[start:end][::-1], TXN_LOG)
    stream = stream_files(
        spark, str(tmp_path / "inbox"), TXN_LOG, maxFilesPerTrigger="1"
    )
    query = detector.build_detector(stream, deployment).trigger(**trigger).start()
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress["batchId"] >= 4
    assert_same_rows(deployment.alert_log.read(), sequential.alerts(txn_rows))


@pytest.mark.parametrize(
    ("write", "after_writing"),
    [
        ((AppendOnlyLog, "append", "alert_log"), False),
        ((AppendOnlyLog, "append", "/changelog"), False),
        ((AppendOnlyLog, "append", "/changelog"), True),
    ],
    ids=["before the alerts", "before the state", "after the state"],
)
def test_detector_recovers_from_crash_without_loss_or_duplicates(
    spark, odd_dir, fine_grained, deployment, monkeypatch, write, after_writing
):
    replay = create_replay(spark, odd_dir, "txn_log")
    replay.feed(detector.build_detector(*replay.streams, deployment), up_to=0.4)
    inject_write_failure(monkeypatch, *write, after_writing)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replay.feed(detector.build_detector(*replay.streams, deployment))
    replay.feed(detector.build_detector(*replay.streams, deployment))

    txn_df = read_table(spark, odd_dir, "txn_log")
    assert_same_rows(
        deployment.alert_log.read(),
        sequential.alerts(read_table_rows(odd_dir, "txn_log")),
    )
    assert_same_rows(deployment.profile_changelog.read(), profile_history(txn_df))
    assert_same_rows(
        spark.read.parquet(deployment.path("quarantine/detector")),
        rejected_transactions(txn_df),
    )

    files_before = list_data_files(deployment)
    drain(detector.build_detector(*replay.streams, deployment))
    assert list_data_files(deployment) == files_before


@pytest.mark.parametrize(
    ("table", "job", "output", "method", "sql"),
    [
        (
            "txn_log",
            detector.deduplicator,
            detector.clean_log,
            "append",
            live_sql.DEDUPLICATED_TRANSACTIONS,
        ),
        (
            "txn_log",
            detector.window_counter,
            detector.window_table,
            "upsert",
            live_sql.NON_EMPTY_VELOCITY_WINDOWS,
        ),
        (
            "alert_log",
            alerts.counter,
            alerts.live_counts,
            "replace",
            live_sql.LIVE_COUNTS,
        ),
        (
            "alert_log",
            alerts.notifier,
            alerts.notification_log,
            "append",
            live_sql.NOTIFICATIONS,
        ),
    ],
    ids=["deduplicator", "window_counter", "counter", "notifier"],
)
def test_batch_retry_is_idempotent(
    spark, odd_dir, deployment, monkeypatch, table, job, output, method, sql
):
    replay = create_replay(spark, odd_dir, table)
    sink = output(deployment)
    inject_write_failure(monkeypatch, type(sink), method, sink.path, after_writing=True)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replay.feed(job(*replay.streams, deployment))
    replay.feed(job(*replay.streams, deployment))
    assert_matches_sql(sink.read(), odd_dir, sql)


@pytest.mark.parametrize("deliveries", [1, 9])
def test_replay_preserves_order_and_cleans_up_only_its_own_files(
    spark, odd_dir, tmp_path, deliveries
):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    seqs_by_batch = []
    paths_before = set(shared_dir.glob("txnrisk/*"))

    def capture_seqs(batch_df, _):
        seqs_by_batch.append(sorted(row["seq"] for row in collect_rows(batch_df)))

    with overridden(spark, {MIN_BATCHES_CONFIG_KEY: str(deliveries)}):
        replay = create_replay(spark, odd_dir, "alert_log")
    with replay:
        assert len(set(shared_dir.glob("txnrisk/*")) - paths_before) == 1
        replay.feed(
            batches.for_each_batch(*replay.streams, str(tmp_path), capture_seqs)
        )
    assert set(shared_dir.glob("txnrisk/*")) == paths_before
    assert len(seqs_by_batch) == deliveries
    assert list(chain(*seqs_by_batch)) == [
        row["seq"] for row in read_table_rows(odd_dir, "alert_log")
    ]


def test_replay_scales_batch_count_and_keeps_batch_size_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replays, "PARTITION_ROWS", 100)
    batch_size = 100 * get_shuffle_partitions(spark)
    row_counts = []
    for num_batches in (3, 18):
        row_counts.clear()
        with Replay(spark.range(num_batches * batch_size).toDF("seq")) as replay:
            stream, progress_dir = *replay.streams, f"{tmp_path}/{num_batches}"
            replay.feed(
                batches.for_each_batch(
                    stream, progress_dir, lambda df, _: row_counts.append(df.count())
                )
            )
        assert (len(row_counts), sum(row_counts)) == (
            num_batches,
            num_batches * batch_size,
        )
        assert max(row_counts) <= 1.1 * batch_size


def test_batch_state_contains_only_current_and_last_saved_keys(spark, tmp_path):
    schema = build_struct(key=LONG, total=LONG)
    states_by_batch = []

    def update_totals(batch):
        states_by_batch.append(
            {row["key"]: row["total"] for row in collect_rows(batch.state)}
        )
        matched_state_df = batch.state.join(batch.rows, "key", "left_semi")
        batch.save(
            batch.rows.union(matched_state_df)
            .groupBy("key")
            .agg(F.sum("total").alias("total"))
        )

    initial_state_df = spark.range(5000).selectExpr("id AS key", "0L AS total")
    for keys in ([1], [2, 2], [1, -1], [2, -1]):
        write_next_file(
            tmp_path / "inbox", [{"key": key, "total": 1} for key in keys], schema
        )
        stream = stream_files(spark, f"{tmp_path}/inbox", schema)
        drain(
            with_keyed_state(
                stream,
                ["key"],
                schema,
                f"{tmp_path}/progress",
                update_totals,
                initial_state_df,
            )
        )
    assert states_by_batch[1:] == [{1: 1, 2: 0}, {1: 1, 2: 2}, {-1: 1, 1: 2, 2: 2}]


def test_history_cache_is_materialized_before_remaining_writers_start(
    spark, deployment, tmp_path
):
    cache_loaded_flags = []

    def write(history_df, _):
        cached_relation = (
            history_df.select("*")
            ._jdf.queryExecution()
            .withCachedData()
            .collectLeaves()
            .head()
        )
        cache_loaded_flags.append(
            cached_relation.cacheBuilder().isCachedColumnBuffersLoaded()
        )
        history_df.count()

    write_next_file(
        tmp_path / "inbox", [make_payment(seq, seq) for seq in range(3)], TXN_LOG
    )
    stream = stream_files(spark, f"{tmp_path}/inbox", TXN_LOG)
    handler = detector.build_account_batch_handler(
        "job", deployment, {"spending": Moments("amount")}, [], write, write, write
    )
    drain(
        with_keyed_state(
            stream,
            ["account_id"],
            detector.SPENDING_STATE,
            deployment.progress("job"),
            handler,
        )
    )
    assert cache_loaded_flags == [False, True, True]


def test_detector_computes_batch_stats_and_caches_in_one_pass(
    spark, deployment, tmp_path, fetched_plans
):
    for seq in range(2):
        write_next_file(tmp_path / "inbox", [make_payment(seq)], TXN_LOG)
        drain(
            detector.build_detector(
                stream_files(spark, f"{tmp_path}/inbox", TXN_LOG), deployment
            )
        )
    assert [plan.count("InMemoryTableScan") for plan in fetched_plans] == [1, 1]
    assert not any("AdaptiveSparkPlan" in plan for plan in fetched_plans)


def test_empty_state_does_not_scan_cached_batch(spark, tmp_path, fetched_plans):
    schema = build_struct(key=LONG, total=LONG)
    states = []
    write_next_file(tmp_path / "inbox", [{"key": 1, "total": 1}], schema)
    stream = stream_files(spark, f"{tmp_path}/inbox", schema)
    progress_dir = f"{tmp_path}/progress"
    drain(
        with_keyed_state(
            stream,
            ["key"],
            schema,
            progress_dir,
            lambda batch: states.append(batch.state.collect()),
        )
    )
    assert states == [[]]
    assert "InMemoryTableScan" not in fetched_plans[-1]


def test_rows_redelivered_within_one_run_are_quarantined(spark, deployment, tmp_path):
    originals = [make_payment(0), make_payment(1), make_payment(2, account_id=None)]
    duplicates = [make_payment(1), make_payment(2, account_id=None)]
    for rows in (originals, [*duplicates, make_payment(3)]):
        write_next_file(tmp_path / "inbox", rows, TXN_LOG)
    drain(
        detector.build_profile_changelog_writer(
            stream_files(spark, f"{tmp_path}/inbox", TXN_LOG, maxFilesPerTrigger="1"),
            deployment,
        )
    )
    expected = [
        {"seq": seq, "txn_count": count} for seq, count in [(0, 1), (1, 2), (3, 3)]
    ]
    assert_same_rows(deployment.profile_changelog.read(), expected)
    assert_same_rows(
        spark.read.parquet(deployment.path("quarantine/profiler_overlap")),
        [{"seq": 1, "saved_seq": 1}],
    )


def test_account_state_survives_restarts_with_resent_invalid_and_empty_batches(
    spark, deployment, tmp_path
):
    resent_rows = [make_payment(seq, transaction_id="t0") for seq in range(3)]
    invalid_rows = [
        make_payment(3, account_id=None),
        make_payment(4, country=None),
        make_payment(5, amount=None),
    ]
    for rows in (
        resent_rows,
        invalid_rows,
        [],
        [make_payment(6), make_payment(7, country="FR")],
    ):
        write_next_file(tmp_path / "inbox", rows, TXN_LOG)
        drain(
            detector.build_detector(
                stream_files(spark, f"{tmp_path}/inbox", TXN_LOG), deployment
            )
        )
    expected_profile = {
        "account_id": "a",
        "profile_updates": 5,
        "txn_count": 5,
        "stddev": 0.0,
        "last_country": "FR",
    }
    expected_alert_counts = {"velocity_alerts": 1, "amount_alerts": 0, "geo_alerts": 1}
    assert_same_rows(
        monitor.get_account_status(deployment),
        [expected_profile | expected_alert_counts],
    )
    assert_same_rows(
        spark.read.parquet(deployment.path("quarantine/detector")), invalid_rows
    )


def test_stream_quarantines_rows_already_processed_by_batch_load(
    spark, deployment, tmp_path
):
    loaded_rows = [make_payment(seq, seq) for seq in range(3)]
    detect_load(create_df(spark, loaded_rows, TXN_LOG), "history", deployment)
    write_next_file(
        tmp_path / "inbox",
        [*loaded_rows, make_payment(3, 3), make_payment(-1, account_id="b")],
        TXN_LOG,
    )
    stream = stream_files(spark, str(tmp_path / "inbox"), TXN_LOG)
    drain(
        detector.build_detector(
            stream, deployment, initial_state=account_state(deployment).read()
        )
    )
    assert deployment.alert_log.read().count() == 0
    assert_same_rows(
        deployment.profile_changelog.read(),
        [{"seq": 3, "txn_count": 4}, {"seq": -1, "txn_count": 1}],
    )
    expected_quarantined = [
        {"seq": seq, "saved_seq": 2, "rejection": "already_counted"} for seq in range(3)
    ]
    assert_same_rows(
        spark.read.parquet(deployment.path("quarantine/detector_overlap")),
        expected_quarantined,
    )

    with pytest.raises(ValueError, match="window_minutes = 2, not 60"):
        detector.build_detector(stream, deployment, RuleSettings(window_minutes=60))
    with pytest.raises(ValueError, match="window_minutes = 2, not 60"):
        detect_load(
            create_df(spark, [make_payment(9)], TXN_LOG),
            "later",
            deployment,
            RuleSettings(window_minutes=60),
        )
    detector.build_detector(stream, deployment, RuleSettings(velocity_threshold=9))


def test_duplicate_file_is_not_double_counted(spark, deployment, tmp_path):
    for _ in range(2):
        write_next_file(
            tmp_path / "inbox", [make_payment(seq, seq) for seq in range(3)], TXN_LOG
        )
        stream = stream_files(spark, str(tmp_path / "inbox"), TXN_LOG)
        drain(
            detector.build_profile_changelog_writer(stream, deployment),
            detector.window_counter(stream, deployment),
        )
    assert_same_rows(
        deployment.profile_changelog.read(),
        [{"txn_count": count} for count in (1, 2, 3)],
    )
    assert_same_rows(detector.window_table(deployment).read(), [{"txn_count": 3}])
    with pytest.raises(ValueError, match="window_minutes = 2, not 5"):
        detector.window_counter(stream, deployment, 5)


def test_snapshot_scorer_loads_profiles_only_once(spark, deployment, tmp_path):
    profiles_df = create_df(
        spark,
        [make_profile(seq, account_id=str(seq)) for seq in range(500)],
        PROFILE_LOG,
    )
    for seq in (1, 2):
        write_next_file(
            tmp_path / "inbox",
            [make_payment(seq, amount=900.0, account_id=str(seq))],
            TXN_LOG,
        )
        job = supplied.build_snapshot_scorer(
            stream_files(spark, str(tmp_path / "inbox"), TXN_LOG),
            profiles_df,
            deployment,
        )
        query = job.trigger(availableNow=True).start()
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] <= 2
    assert_same_rows(deployment.alert_log.read(), [{"seq": 1}, {"seq": 2}])


def create_history_scorer(spark, deployment, input_dir, **options):
    payment_stream = stream_files(spark, f"{input_dir}/payments", TXN_LOG)
    profile_stream = stream_files(spark, f"{input_dir}/profiles", PROFILE_LOG)
    return supplied.build_history_scorer(
        payment_stream, profile_stream, deployment, **options
    )


def test_history_scorer_looks_up_only_accounts_with_payments(
    spark, deployment, tmp_path
):
    write_next_file(
        tmp_path / "profiles",
        [make_profile(seq, account_id=str(seq)) for seq in range(500)],
        PROFILE_LOG,
    )
    write_next_file(
        tmp_path / "payments",
        [make_payment(500, amount=900.0, account_id="7")],
        TXN_LOG,
    )
    query = (
        create_history_scorer(spark, deployment, tmp_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] <= 2
    assert_same_rows(
        supplied.get_traced_alert_log(deployment).read(),
        [{"seq": 500, "profile_seq": 7}],
    )


def test_history_scorer_detects_hot_keys_in_one_scan(
    spark, fine_grained, deployment, tmp_path, fetched_plans
):
    write_next_file(
        tmp_path / "profiles",
        [make_profile(seq) for seq in range(0, 100, 10)],
        PROFILE_LOG,
    )
    write_next_file(
        tmp_path / "payments",
        [make_payment(seq, amount=900.0) for seq in range(100)],
        TXN_LOG,
    )
    drain(create_history_scorer(spark, deployment, tmp_path))
    assert [plan.count("InMemoryTableScan") for plan in fetched_plans] == [1, 1]
    expected = [
        {"seq": seq, "profile_seq": (seq - 1) // 10 * 10} for seq in range(1, 100)
    ]
    assert_same_rows(supplied.get_traced_alert_log(deployment).read(), expected)


@pytest.mark.parametrize("by_record_time", [False, True])
def test_supplied_profiles_persist_across_single_source_invalid_and_empty_batches(
    spark, deployment, tmp_path, by_record_time
):
    def make_large_payment(seq, **overrides):
        return make_payment(seq, seq, 900.0, transaction_id="resent", **overrides)

    input_batches = [
        (
            [],
            [
                make_profile(0),
                make_profile(1, account_id="b"),
                make_profile(2, account_id=None),
            ],
        ),
        ([], []),
        (
            [],
            [
                make_profile(3, account_id="b", is_deleted=True),
                make_profile(4, is_deleted=None),
            ],
        ),
        (
            [
                make_large_payment(5),
                make_large_payment(6),
                make_large_payment(7, account_id="b"),
                make_large_payment(8, account_id=None),
                make_large_payment(9, city=None),
            ],
            [],
        ),
    ]
    for payments, profiles in input_batches:
        write_next_file(tmp_path / "payments", payments, TXN_LOG)
        write_next_file(tmp_path / "profiles", profiles, PROFILE_LOG)
        drain(
            create_history_scorer(
                spark, deployment, tmp_path, by_record_time=by_record_time
            )
        )
    assert_same_rows(
        supplied.get_traced_alert_log(deployment).read(),
        [{"seq": seq, "profile_seq": 0} for seq in (5, 6)],
    )


def test_batch_without_lookups_does_not_reread_changelog(spark, tmp_path):
    schema = build_struct(key=LONG, total=LONG)
    state_keys_by_batch = []

    def replace_state(batch):
        state_keys_by_batch.append({row["key"] for row in collect_rows(batch.state)})
        batch.save(batch.rows)

    for keys, total in [([1], 0), ([], 0), ([2], 0), ([], 0), ([1], 1)]:
        write_next_file(
            tmp_path / "inbox", [{"key": key, "total": total} for key in keys], schema
        )
        stream = stream_files(spark, f"{tmp_path}/inbox", schema)
        lookups = stream.filter("total > 0")
        drain(
            with_keyed_state(
                stream,
                ["key"],
                schema,
                f"{tmp_path}/progress",
                replace_state,
                lookups=lookups,
            )
        )
    assert state_keys_by_batch == [set(), set(), {1}]


def test_join_batch_retry_is_idempotent(spark, odd_dir, deployment, monkeypatch):
    log_dfs = [read_table(spark, odd_dir, table) for table in ("alert_log", "txn_log")]
    replay = Replay(*log_dfs, order=unix_millis("record_ts"))
    inject_write_failure(
        monkeypatch, AppendOnlyLog, "append", "enriched_alerts", after_writing=True
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replay.feed(enrichment.build_alert_enricher(*replay.streams, deployment))
    replay.feed(enrichment.build_alert_enricher(*replay.streams, deployment))
    enrichment.flush_pending_alerts(deployment, *log_dfs)
    assert_matches_sql(
        enrichment.get_enriched_alert_log(deployment).read(),
        odd_dir,
        live_sql.ENRICHED_ALERTS,
    )


def test_traffic_batch_retry_is_idempotent(spark, odd_dir, deployment, monkeypatch):
    replay = create_replay(spark, odd_dir, "txn_log")
    inject_write_failure(
        monkeypatch, KeyedTable, "upsert", "traffic", after_writing=True
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replay.feed(traffic.build_traffic_monitor(*replay.streams, deployment))
    replay.feed(traffic.build_traffic_monitor(*replay.streams, deployment))
    assert_matches_sql(
        traffic.get_traffic_table(deployment).read(), odd_dir, live_sql.HOURLY_TRAFFIC
    )


def test_traffic_monitor_counts_late_data_after_far_future_timestamp(
    spark, deployment, tmp_path
):
    backlog = [make_payment(seq, -DAY, log_partition=1) for seq in range(20, 30)]
    for rows in (
        [make_payment(0), make_payment(1, 365 * DAY)],
        [make_payment(2, 60)],
        [make_payment(3, 90)],
        backlog,
    ):
        write_next_file(tmp_path / "inbox", rows, TXN_LOG)
        drain(
            traffic.build_traffic_monitor(
                stream_files(spark, str(tmp_path / "inbox"), TXN_LOG), deployment
            )
        )
    expected = [
        {"log_partition": partition, "record_count": count}
        for partition, count in [(0, 3), (0, 1), (1, 10)]
    ]
    assert_same_rows(traffic.get_traffic_table(deployment).read(), expected)


def test_join_matches_timestamps_at_and_before_epoch(spark, deployment, tmp_path):
    seconds_by_seq = {
        1: -START.timestamp() - 1900 * 365 * DAY,
        2: -START.timestamp() - 60,
        3: -START.timestamp(),
    }
    write_next_file(
        tmp_path / "alerts",
        [make_alert(seq, seconds + 5) for seq, seconds in seconds_by_seq.items()],
        ALERT_LOG,
    )
    write_next_file(
        tmp_path / "payments",
        [make_payment(seq, seconds) for seq, seconds in seconds_by_seq.items()],
        TXN_LOG,
    )
    streams = stream_files(spark, f"{tmp_path}/alerts", ALERT_LOG), stream_files(
        spark, f"{tmp_path}/payments", TXN_LOG
    )
    drain(enrichment.build_alert_enricher(*streams, deployment))
    assert_same_rows(
        enrichment.get_enriched_alert_log(deployment).read(),
        [{"alert_seq": seq, "txn_seq": seq} for seq in seconds_by_seq],
    )


def test_join_salt_count_persists_when_shuffle_partitions_change(spark, deployment):
    with overridden(spark, {SHUFFLE_PARTITIONS: "2500"}):
        assert enrichment.get_salt_count(deployment) == 100
    assert enrichment.get_salt_count(deployment) == 100
    assert enrichment.get_salt_count(
        deployment.environment("small")
    ) <= get_shuffle_partitions(spark)


def test_window_state_holds_one_row_per_account(spark, deployment, tmp_path):
    write_next_file(
        tmp_path / "inbox",
        [make_payment(seq, 100 * seq, account_id=f"a{seq % 3}") for seq in range(60)],
        TXN_LOG,
    )
    query = detector.window_counter(
        stream_files(spark, str(tmp_path / "inbox"), TXN_LOG), deployment
    ).start()
    query.processAllAvailable()
    query.stop()
    assert detector.window_table(deployment).read().count() == 60
    state_df = spark.read.format("statestore").load(
        f"{deployment.progress('window_counter')}/checkpoint"
    )
    assert state_df.filter("key._key IS NOT NULL").count() == 3


def test_alert_is_published_to_feed_only_after_upsert(
    spark, deployment, tmp_path, monkeypatch
):
    alert_rows = [
        make_alert(1, risk_score=0.87),
        make_alert(2, alert_id="a1", risk_score=0.5),
    ]
    write_next_file(tmp_path / "inbox", alert_rows, ALERT_LOG)
    job = alerts.build_alert_consumer(
        stream_files(spark, str(tmp_path / "inbox"), ALERT_LOG),
        deployment.alert_table,
        deployment,
    )
    inject_write_failure(
        monkeypatch, KeyedTable, "upsert", "alert_table", after_writing=False
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        drain(job)
    assert deployment.feed.is_empty()

    drain(job)
    assert_same_rows(
        deployment.alert_table.read(),
        [{"alert_id": "a1", "transaction_id": "t2", "risk_score": 0.5}],
    )
    events = collect_rows(deployment.feed.read().orderBy("seq"))
    assert [
        sequential.parse_event(event["payload"])["risk_score"] for event in events
    ] == [0.87, 0.5]


def test_latest_alerts_snapshot_is_replaced_after_each_batch(
    spark, deployment, tmp_path
):
    write_next_file(
        tmp_path / "inbox", [make_alert(seq, -seq) for seq in range(3)], ALERT_LOG
    )
    job = alerts.build_latest_alerts_writer(
        stream_files(spark, str(tmp_path / "inbox"), ALERT_LOG), deployment
    )

    def run_and_collect_seqs(snapshot: SnapshotTable) -> list[int]:
        drain(job)
        return [
            row["seq"] for row in collect_rows(snapshot.read().orderBy("list_position"))
        ]

    assert run_and_collect_seqs(alerts.get_latest_alerts_table(deployment)) == [2, 1, 0]
    write_next_file(
        tmp_path / "inbox", [make_alert(seq, -seq) for seq in range(3, 55)], ALERT_LOG
    )
    assert run_and_collect_seqs(alerts.get_latest_alerts_table(deployment)) == list(
        range(54, 4, -1)
    )


def test_join_matches_across_batches_and_evicts_expired_state(
    spark, deployment, tmp_path
):
    write_next_file(
        tmp_path / "alerts", [make_alert(1, 10, transaction_id="unknown")], ALERT_LOG
    )
    write_next_file(
        tmp_path / "payments", [make_payment(seq, seq) for seq in range(2, 30)], TXN_LOG
    )
    streams = stream_files(spark, f"{tmp_path}/alerts", ALERT_LOG), stream_files(
        spark, f"{tmp_path}/payments", TXN_LOG
    )
    drain(enrichment.build_alert_enricher(*streams, deployment))

    write_next_file(
        tmp_path / "alerts",
        [make_alert(2, 3602), make_alert(3, 3603.001), make_alert(99, 90_000)],
        ALERT_LOG,
    )
    write_next_file(tmp_path / "payments", [make_payment(99, 90_000)], TXN_LOG)
    with overridden(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        query = (
            enrichment.build_alert_enricher(*streams, deployment)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    matches = {
        row["alert_seq"]: row["txn_seq"]
        for row in collect_rows(enrichment.get_enriched_alert_log(deployment).read())
    }
    assert matches == {1: None, 2: 2, 3: None, 99: 99}
    # The state store retains only the last payment and one copy of the last alert per salt.
    assert query.lastProgress["stateOperators"][0][
        "numRowsTotal"
    ] == 1 + enrichment.get_salt_count(deployment)


def test_join_stores_state_only_for_rows_near_batch_time_boundaries(
    spark, deployment, tmp_path
):
    alert_seqs = range(0, 4000, 4)
    write_next_file(
        tmp_path / "alerts",
        [make_alert(seq, 600 * seq + 5) for seq in alert_seqs],
        ALERT_LOG,
    )
    write_next_file(
        tmp_path / "payments",
        [make_payment(seq, 600 * seq) for seq in range(4000)],
        TXN_LOG,
    )
    streams = stream_files(spark, f"{tmp_path}/alerts", ALERT_LOG), stream_files(
        spark, f"{tmp_path}/payments", TXN_LOG
    )
    query = (
        enrichment.build_alert_enricher(*streams, deployment)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    expected = [{"alert_seq": seq, "txn_seq": seq} for seq in alert_seqs]
    assert_same_rows(enrichment.get_enriched_alert_log(deployment).read(), expected)
    assert (
        sum(
            progress["stateOperators"][0]["numRowsUpdated"]
            for progress in query.recentProgress
        )
        < 400
    )


def test_records_to_dashboard_pipeline_end_to_end(spark, data_dir):
    alerts_by_reason = defaultdict(list)
    for row in sequential.alerts(
        sequential.decode_transaction_log(
            read_table_rows(data_dir, "topic_records"), "transactions-prod"
        )
    ):
        alerts_by_reason[row["reason"]].append(row)
    expected = [
        {
            "reason": reason,
            "alert_count": len(rows),
            "account_count": len({row["account_id"] for row in rows}),
            "avg_risk": statistics.fmean(row["risk_score"] for row in rows),
            "last_detected_at": max(row["detected_at"] for row in rows),
        }
        for reason, rows in alerts_by_reason.items()
    ]
    assert_same_rows(live.records_to_dashboard_stream(spark, data_dir), expected)


def test_alert_topic_consumer_upserts_by_alert_id(spark, data_dir):
    records = [
        row
        for row in read_table_rows(data_dir, "topic_records")
        if row["topic"] == "alerts-prod"
    ]
    decoded = (sequential.decode(row["payload"], 4) for row in records)
    alerts_by_id = {
        row["alert_id"]: {name: row[name] for name in ALERT.names}
        for row in decoded
        if row["status"] == "ok"
    }
    assert_same_rows(
        live.alert_topic_consumer_stream(spark, data_dir), list(alerts_by_id.values())
    )


def test_alert_topic_consumer_quarantines_malformed_records_and_publishes_valid_ones(
    spark, odd_dir, deployment
):
    replay = create_replay(spark, odd_dir, "topic_records")
    replay.feed(
        monitor.build_alert_topic_consumer(*replay.streams, deployment, "staging")
    )
    records = [
        row
        for row in read_table_rows(odd_dir, "topic_records")
        if row["topic"] == "alerts-staging"
    ]
    malformed_records = [
        row for row in records if sequential.decode(row["payload"], 4)["status"] != "ok"
    ]
    staging = deployment.environment("staging")
    assert_same_rows(
        spark.read.parquet(staging.path("quarantine/record_consumer")),
        malformed_records,
    )
    assert_same_rows(
        staging.feed.read(),
        [{"seq": row["seq"]} for row in records if row not in malformed_records],
    )


def test_environments_have_isolated_state(spark, data_dir):
    expected = []
    for environment in live.ENVIRONMENTS:
        txn_rows = sequential.decode_transaction_log(
            read_table_rows(data_dir, "topic_records"), f"transactions-{environment}"
        )
        alert_counts = Counter(
            (row["account_id"], row["reason"]) for row in sequential.alerts(txn_rows)
        )
        amounts_by_account = defaultdict(list)
        for row in sequential.get_valid_transactions(txn_rows):
            amounts_by_account[row["account_id"]].append(row["amount"])
        expected += [
            {
                "environment": environment,
                "account_id": account_id,
                "txn_count": len(amounts),
            }
            | {"avg_amount": statistics.fmean(amounts)}
            | {
                f"{name}_alerts": alert_counts[account_id, reason]
                for reason, name in RULE_NAMES.items()
            }
            for account_id, amounts in amounts_by_account.items()
        ]
    assert_same_rows(live.isolated_environments_stream(spark, data_dir), expected)


def test_environments_stop_and_resume_independently(spark, odd_dir, deployment):
    replay = create_replay(spark, odd_dir, "topic_records")
    records = read_table_rows(odd_dir, "topic_records")
    prod_job, staging_job = (
        monitor.build_record_detector(*replay.streams, deployment, name)
        for name in live.ENVIRONMENTS
    )
    replay.feed(prod_job, staging_job, up_to=0.5)
    staging = deployment.environment("staging")
    files_before = list_data_files(staging)
    replay.feed(prod_job)
    assert list_data_files(staging) == files_before

    drain(staging_job)
    txn_rows = sequential.decode_transaction_log(records, "transactions-staging")
    assert_same_rows(staging.alert_log.read(), sequential.alerts(txn_rows))
    invalid_seqs = {row["seq"] for row in txn_rows} - {
        row["seq"] for row in sequential.get_valid_transactions(txn_rows)
    }
    expected_quarantined = [
        {"seq": row["seq"], "payload": row["payload"]}
        for row in records
        if row["seq"] in invalid_seqs
    ]
    assert_same_rows(
        spark.read.parquet(staging.path("quarantine/detector")), expected_quarantined
    )
