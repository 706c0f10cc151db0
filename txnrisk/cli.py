"""Command-line interface. Run `python -m txnrisk <command> --help` for each job's usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from txnrisk.config import REASONS, InjectionSettings, RuleSettings
from txnrisk.deployment import Deployment
from txnrisk.jobs.alert_table import merge_alerts, refresh_dashboard
from txnrisk.jobs.detection import (
    account_state,
    backfill,
    detect_load,
    merge_profile_load,
    profile_summaries,
)
from txnrisk.jobs.evaluation import train_and_score
from txnrisk.jobs.ingest import publish_transactions
from txnrisk.operators import alert_search
from txnrisk.operators.segments import SortKey
from txnrisk.plans import (
    alerts,
    detection,
    estimates,
    ingest,
    learning,
    live,
    profiles,
    tuning,
)
from txnrisk.schemas import ALERT_LOG, TOPIC_RECORD, TXN_LABEL, TXN_LOG
from txnrisk.session import build_session
from txnrisk.sources.connectors import stream_topics
from txnrisk.sources.outputs import publish
from txnrisk.sources.records import (
    ALERTS_TOPIC,
    DEFAULT_TOPICS,
    PROFILES_TOPIC,
    TRANSACTIONS_TOPIC,
    Topics,
)
from txnrisk.sources.replay import catch_up, drain
from txnrisk.sources.tables import read_files, stream_files
from txnrisk.streaming.alerts import build_alert_consumer, build_alert_subscription
from txnrisk.streaming.detector import build_detector, window_table
from txnrisk.streaming.monitor import (
    build_monitoring_writers,
    build_alert_topic_consumer,
    build_topic_publishers,
)
from txnrisk.streaming.serving import build_model_scoring_writers
from txnrisk.streaming.supplied import profile_table
from txnrisk.streaming.topics import (
    TOPIC_DETECTOR,
    build_transaction_producer,
    build_topic_detector,
    build_topic_scorer,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

# argparse settings for a repeatable NAME VALUE option.
_KEY_VALUE_ARG_OPTIONS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `plans` package, keyed by name."""
    return {
        name: function
        for module in (
            detection,
            profiles,
            ingest,
            alerts,
            tuning,
            estimates,
            learning,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _sort_key(text: str) -> SortKey:
    """Parse a column name with an optional sort direction, such as `risk_score,desc`."""
    name, _, direction = text.partition(",")
    if direction not in ("", "asc", "desc"):
        raise argparse.ArgumentTypeError(
            f"the direction must be asc or desc, not {direction!r}"
        )
    return SortKey(name, descending=direction == "desc")


def _build_rule_settings(args: Arguments) -> RuleSettings:
    return RuleSettings(*(getattr(args, field.name) for field in fields(RuleSettings)))


def _read_batch_input(
    spark: SparkSession, args: Arguments, schema: StructType
) -> DataFrame:
    return read_files(spark, args.input, schema, args.format)


def _read_stream_input(
    spark: SparkSession, args: Arguments, schema: StructType
) -> DataFrame:
    return stream_files(
        spark, args.input, schema, args.format, **dict(args.source_option)
    )


def _resolve_topics(args: Arguments) -> Topics:
    defaults = (
        Topics.of_environment(args.environment)
        if "environment" in args
        else DEFAULT_TOPICS
    )
    overrides = {field.name: getattr(args, field.name) for field in fields(Topics)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _read_topic_records(
    spark: SparkSession,
    args: Arguments,
    *topic_kinds: str,
    skip_origin: str | None = None,
) -> DataFrame:
    if args.format == "kafka":
        topic_names = [_resolve_topics(args).name(kind) for kind in topic_kinds]
        return stream_topics(
            spark, args.input, topic_names, skip_origin, **dict(args.source_option)
        )
    return _read_stream_input(spark, args, TOPIC_RECORD)


def _publish_or_show(df: DataFrame, args: Arguments, num_rows: int = 20) -> None:
    if args.output:
        publish(df, args.output)
    else:
        df.show(num_rows, truncate=40)


def _run_streams(
    spark: SparkSession, args: Arguments, *writers: DataStreamWriter
) -> None:
    if args.every is None:
        is_rate_limited = any(
            name.lower().endswith("pertrigger")
            for name, _ in getattr(args, "source_option", ())
        )
        (catch_up if is_rate_limited else drain)(*writers)
        return
    active_queries = [
        writer.trigger(processingTime=args.every).start() for writer in writers
    ]
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in active_queries:
            query.stop()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Compute alerts and account profiles from a full transaction log."""
    backfill(
        _read_batch_input(spark, args, TXN_LOG),
        Deployment(spark, args.root),
        _build_rule_settings(args),
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Detect fraud in an incremental load of transactions and update the account state."""
    detect_load(
        _read_batch_input(spark, args, TXN_LOG),
        args.load_id,
        Deployment(spark, args.root),
        _build_rule_settings(args),
    )


def _merge_profiles(spark: SparkSession, args: Arguments) -> None:
    """Merge a load of transactions into the stored account profiles."""
    merge_profile_load(
        _read_batch_input(spark, args, TXN_LOG),
        args.load_id,
        Deployment(spark, args.root),
    )


def _detect(spark: SparkSession, args: Arguments) -> None:
    """Run the streaming detector on a directory of incoming transaction files."""
    deployment = Deployment(spark, args.root)
    initial_state = account_state(deployment).read() if args.after_loads else None
    _run_streams(
        spark,
        args,
        build_detector(
            _read_stream_input(spark, args, TXN_LOG),
            deployment,
            _build_rule_settings(args),
            initial_state,
        ),
    )


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Run one environment's pipeline from raw transaction records to the alert table."""
    records = _read_topic_records(spark, args, TRANSACTIONS_TOPIC)
    deployment = Deployment(spark, args.root)
    _run_streams(
        spark,
        args,
        *build_monitoring_writers(
            records,
            deployment,
            args.environment,
            _build_rule_settings(args),
            _resolve_topics(args),
        ),
    )


def _produce(spark: SparkSession, args: Arguments) -> None:
    """Send a stream of payments to the transaction topic, optionally injecting anomalies."""
    injection = InjectionSettings(args.amount_rate, args.geo_rate, args.seed)
    deployment = Deployment(spark, args.root)
    writer = build_transaction_producer(
        _read_stream_input(spark, args, TXN_LOG),
        deployment,
        _resolve_topics(args),
        injection,
        args.brokers,
    )
    _run_streams(spark, args, writer)


def _score_topics(spark: SparkSession, args: Arguments) -> None:
    """Score the raw transaction topic against the raw profile topic and write to the alert log."""
    records = _read_topic_records(spark, args, TRANSACTIONS_TOPIC, PROFILES_TOPIC)
    deployment = Deployment(spark, args.root)
    _run_streams(
        spark,
        args,
        build_topic_scorer(
            records,
            deployment,
            _resolve_topics(args),
            _build_rule_settings(args),
            args.format == "kafka",
        ),
    )


def _detect_topics(spark: SparkSession, args: Arguments) -> None:
    """Run the full detector, reading the transaction and profile topics and writing the profile and alert topics."""
    records = _read_topic_records(
        spark, args, TRANSACTIONS_TOPIC, PROFILES_TOPIC, skip_origin=TOPIC_DETECTOR
    )
    deployment = Deployment(spark, args.root)
    writer = build_topic_detector(
        records,
        deployment,
        _resolve_topics(args),
        _build_rule_settings(args),
        args.format == "kafka",
        args.brokers,
    )
    _run_streams(spark, args, writer)


def _relay(spark: SparkSession, args: Arguments) -> None:
    """Publish an environment's profile updates and alerts as binary records on their topics."""
    _run_streams(
        spark,
        args,
        *build_topic_publishers(
            Deployment(spark, args.root),
            args.environment,
            args.brokers,
            _resolve_topics(args),
        ),
    )


def _consume_topic(spark: SparkSession, args: Arguments) -> None:
    """Upsert raw records from an environment's alert topic into its alert table and forward them to the feed."""
    records = _read_topic_records(spark, args, ALERTS_TOPIC)
    _run_streams(
        spark,
        args,
        build_alert_topic_consumer(
            records,
            Deployment(spark, args.root),
            args.environment,
            _resolve_topics(args),
        ),
    )


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Upsert a stream of alerts into the alert table and forward them to the feed."""
    deployment = Deployment(spark, args.root)
    _run_streams(
        spark,
        args,
        build_alert_consumer(
            _read_stream_input(spark, args, ALERT_LOG),
            deployment.alert_table,
            deployment,
            args.name,
        ),
    )


def _subscribe(spark: SparkSession, args: Arguments) -> None:
    """Send a subscriber the alerts published since it connected, as JSON events."""
    writer = build_alert_subscription(
        _read_stream_input(spark, args, ALERT_LOG),
        Deployment(spark, args.root),
        args.name,
        args.since,
    )
    _run_streams(spark, args, writer)


def _merge_alerts(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of alert records into the alert table by id."""
    merged = merge_alerts(
        _read_batch_input(spark, args, ALERT_LOG),
        Deployment(spark, args.root).alert_table,
    )
    merged.groupBy("outcome").count().show()


def _alerts(spark: SparkSession, args: Arguments) -> None:
    """List one page of the alert table, optionally filtered by account, reason or minimum risk."""
    filtered_alerts = alert_search.filter_by_reason_and_risk(
        Deployment(spark, args.root).alert_table.read(), args.reason, args.min_risk
    )
    if args.account is not None:
        filtered_alerts = alert_search.filter_by_account(filtered_alerts, args.account)
    page = alert_search.page(
        filtered_alerts, args.page, args.size, args.sort or alert_search.NEWEST_FIRST
    )
    _publish_or_show(page.orderBy("list_position"), args, args.size)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard's statistics from the alert table."""
    deployment = Deployment(spark, args.root)
    refresh_dashboard(deployment.alert_table.read(), deployment.path("dashboard")).show(
        truncate=False
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write a transaction table as binary records keyed by account."""
    publish_transactions(
        _read_batch_input(spark, args, TXN_LOG),
        Deployment(spark, args.root).path("published"),
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a fraud model, then score transactions at or after its cutoff and report evaluation metrics."""
    txn_log = _read_batch_input(spark, args, TXN_LOG)
    labels = read_files(spark, args.labels, TXN_LABEL, args.format)
    train_and_score(
        txn_log, labels, Deployment(spark, args.root), args.cutoff, args.version
    )


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Score a live transaction stream with a saved fraud model."""
    _run_streams(
        spark,
        args,
        *build_model_scoring_writers(
            _read_stream_input(spark, args, TXN_LOG),
            Deployment(spark, args.root),
            args.version,
        ),
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the upserts in a deployment's keyed tables into full snapshots to keep reads fast."""
    deployment = Deployment(spark, args.root)
    deployment.alert_table.compact()
    for get_table in (account_state, profile_summaries, profile_table, window_table):
        get_table(deployment).compact()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory containing the standard tables."""
    _publish_or_show(get_named_queries()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    (
        source,
        root,
        rules,
        trigger,
        stream_source,
        load,
        environment,
        topics,
        brokers,
        output,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(10))
    source.add_argument(
        "--input",
        required=True,
        help="file or folder to read, or brokers for a Kafka topic",
    )
    source.add_argument(
        "--format",
        default="parquet",
        help="a file format, or kafka for a topic (default: parquet)",
    )
    root.add_argument(
        "--root",
        required=True,
        help="folder of the deployment's outputs, state and progress",
    )
    for field in fields(RuleSettings):
        flag = f"--{field.name.replace('_', '-')}"
        rules.add_argument(
            flag, type=field.type, default=field.default, help="(default: %(default)s)"
        )
    trigger.add_argument(
        "--every",
        help="keep running with this trigger interval, instead of stopping when caught up",
    )
    stream_source.add_argument(
        "--source-option",
        **_KEY_VALUE_ARG_OPTIONS,
        help="an option of the stream's source, such as a rate limit",
    )
    streaming = (source, stream_source, root, trigger)
    load.add_argument(
        "--load-id",
        required=True,
        help="name of the load; a finished one is not applied again",
    )
    environment.add_argument(
        "--environment",
        required=True,
        help="such as prod; ends the default topic names",
    )
    for field in fields(Topics):
        topics.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=field.type,
            help=f"(default: {field.default})",
        )
    brokers.add_argument(
        "--brokers",
        help="Kafka brokers; without them the records are written to <root>/topics",
    )
    output.add_argument(
        "--output",
        help="publish the whole result here instead of showing its first rows",
    )

    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Payment-risk analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        **_KEY_VALUE_ARG_OPTIONS,
        help="a Spark setting, which also overrides the library's own defaults",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("backfill", _backfill, source, root, rules)
    add_command("load", _load, source, root, rules, load)
    add_command("merge-profiles", _merge_profiles, source, root, load)
    add_argument = add_command("detect", _detect, *streaming, rules)
    add_argument(
        "--after-loads",
        action="store_true",
        help="start from the state that `load` has saved under the root",
    )
    add_command("monitor", _monitor, *streaming, rules, environment, topics)
    add_command("relay", _relay, root, trigger, environment, topics, brokers)
    add_command("consume-topic", _consume_topic, *streaming, environment, topics)
    add_argument = add_command("produce", _produce, *streaming, topics, brokers)
    add_argument(
        "--amount-rate",
        type=float,
        default=0.0,
        help="share of payments that get a planted amount (default: 0)",
    )
    add_argument(
        "--geo-rate",
        type=float,
        default=0.0,
        help="share of payments that get a distant place (default: 0)",
    )
    add_argument("--seed", type=int, default=0, help="picks those payments")
    add_command("score-topics", _score_topics, *streaming, rules, topics)
    add_command("detect-topics", _detect_topics, *streaming, rules, topics, brokers)
    add_argument = add_command("consume", _consume, *streaming)
    add_argument(
        "--name",
        default="consumer",
        help="whose progress to resume (default: %(default)s)",
    )
    add_argument = add_command("subscribe", _subscribe, *streaming)
    add_argument("--name", required=True, help="the subscriber")
    add_argument("--since", required=True, type=_instant, help="when it connected")
    add_command("merge-alerts", _merge_alerts, source, root)
    add_argument = add_command("alerts", _alerts, root, output)
    add_argument("--account", help="an account id, matched exactly")
    add_argument("--reason", choices=[*REASONS, "ALL"])
    add_argument("--min-risk", type=float, help="in percent")
    add_argument("--page", type=int, default=0, help="counted from zero")
    add_argument(
        "--size",
        type=int,
        default=alert_search.PAGE_SIZE,
        help="(default: %(default)s)",
    )
    add_argument(
        "--sort",
        type=_sort_key,
        action="append",
        help="like risk_score,desc; repeatable (default: newest first)",
    )
    add_command("dashboard", _dashboard, root)
    add_command("publish", _publish, source, root)
    add_argument = add_command("train", _train, source, root)
    add_argument("--labels", required=True, help="file or folder of review verdicts")
    add_argument(
        "--cutoff",
        required=True,
        type=_instant,
        help="learn only from what was known before this time",
    )
    add_argument("--version", required=True, help="a new name for the model")
    add_argument = add_command("serve", _serve, *streaming)
    add_argument("--version", required=True, help="the saved model to use")
    add_command("compact", _compact, root)
    add_argument = add_command("query", _query, output)
    add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of the names that `list` prints",
    )
    add_argument("--data-dir", required=True, help="folder that holds <table>.parquet")
    subparsers.add_parser("list", help="Print the named queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name:<33}{query.__doc__}"
                for name, query in get_named_queries().items()
            )
        )
    else:
        args.run(
            SparkSession.getActiveSession() or build_session(settings=dict(args.conf)),
            args,
        )
