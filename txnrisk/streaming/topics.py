"""Topic-to-topic streaming jobs: the producer, the detector, and a scorer that uses only the profile topic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.config import (
    DEFAULT_INJECTION,
    DEFAULT_RULES,
    InjectionSettings,
    RuleSettings,
)
from txnrisk.deployment import Deployment
from txnrisk.functions.times import now
from txnrisk.operators import supplied, topic_detection
from txnrisk.operators.injection import inject_anomalies
from txnrisk.operators.validation import is_valid, rejected_transactions
from txnrisk.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    TOPIC_RECORD,
    get_field_types,
    build_struct,
)
from txnrisk.session import cached, run_concurrently
from txnrisk.sources import records as wire
from txnrisk.sources.connectors import send_records
from txnrisk.sources.outputs import AppendOnlyLog
from txnrisk.sources.records import (
    ALERTS_TOPIC,
    DEFAULT_TOPICS,
    PROFILES_TOPIC,
    TRANSACTIONS_TOPIC,
    Topics,
)
from txnrisk.streaming.batches import for_each_batch
from txnrisk.streaming.state import StatefulBatch, with_keyed_state
from txnrisk.streaming.supplied import BASELINE_STATE, TRACED_ALERT

TOPIC_DETECTOR = "topic_detector"

INJECTED_ANOMALY = build_struct(
    seq=LONG, transaction_id=STRING, amount_injected=BOOLEAN, geo_injected=BOOLEAN
)
KEYED_ALERT = build_struct(**get_field_types(TRACED_ALERT), record_key=STRING)


def get_topic_log(deployment: Deployment, topic: str) -> AppendOnlyLog:
    """Return the file-backed log used in place of a topic when no broker is configured."""
    return AppendOnlyLog(
        deployment.spark, deployment.path(f"topics/{topic}"), TOPIC_RECORD
    )


@dataclass(frozen=True)
class TopicWriter:
    """Writes rows as binary records to `brokers` (at least once) or, if unset, to a topic log (exactly once)."""

    deployment: Deployment
    topics: Topics
    brokers: str | None = None
    origin: str | None = None

    def send(
        self, df: DataFrame, topic_kind: str, batch_label: str, key: str = "account_id"
    ) -> None:
        """Encode `df` as records keyed by the `key` column and send them to the topic for `topic_kind`."""
        topic = self.topics.name(topic_kind)
        encoded_df = wire.encode_records(
            df, self.topics.record_type(topic_kind), self.topics.partitions, key
        )
        if self.brokers:
            send_records(encoded_df, self.brokers, topic, self.origin)
        else:
            records_df = encoded_df.withColumns(
                {"topic": lit(topic), "record_ts": now()}
            )
            get_topic_log(self.deployment, topic).append(records_df, batch_label)


def get_injected_anomaly_log(deployment: Deployment) -> AppendOnlyLog:
    """Return the log of anomalies injected by the producer. The published records themselves are not flagged."""
    return AppendOnlyLog(deployment.spark, deployment.path("planted"), INJECTED_ANOMALY)


def build_transaction_producer(
    transactions_df: DataFrame,
    deployment: Deployment,
    topics: Topics = DEFAULT_TOPICS,
    injection_settings: InjectionSettings = DEFAULT_INJECTION,
    brokers: str | None = None,
) -> DataStreamWriter:
    """Build a job that publishes valid transactions, some with injected anomalies, and quarantines invalid ones."""
    writer = TopicWriter(deployment, topics, brokers)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            injected_df = inject_anomalies(batch_df, injection_settings)
            run_concurrently(
                batch_df.sparkSession,
                lambda: writer.send(injected_df, TRANSACTIONS_TOPIC, batch_label),
                lambda: get_injected_anomaly_log(deployment).append(
                    injected_df.filter("amount_injected OR geo_injected"), batch_label
                ),
                lambda: deployment.quarantine(
                    "producer", rejected_transactions(batch_df), batch_label
                ),
            )

    return for_each_batch(
        transactions_df, deployment.progress("producer"), process_batch
    )


def _filter_input_topics(records_df: DataFrame, topics: Topics) -> DataFrame:
    is_input_topic = col("topic").isin(topics.transactions_topic, topics.profiles_topic)
    return records_df.filter(is_input_topic).select(TOPIC_RECORD.names)


def _build_decoding_handler(
    job_name: str,
    deployment: Deployment,
    topics: Topics,
    process_batch: Callable[[StatefulBatch, DataFrame, DataFrame], None],
) -> Callable[[StatefulBatch], None]:
    """Build a batch handler that decodes raw records once and quarantines the invalid ones.

    The handler passes the transaction log and profile changelog to `process_batch`.
    """

    def decode_batch(batch: StatefulBatch) -> None:
        with (
            cached(wire.decode_transaction_log(batch.rows, topics)) as transactions_df,
            cached(wire.decode_profile_records(batch.rows, topics)) as profiles_df,
        ):
            quarantine_cols = [*TOPIC_RECORD.names, "status"]
            invalid_df = (
                transactions_df.filter(~is_valid())
                .select(quarantine_cols)
                .union(profiles_df.filter(~col("is_usable")).select(quarantine_cols))
            )
            deployment.quarantine(job_name, invalid_df, batch.label)
            process_batch(
                batch,
                transactions_df.drop("payload", "topic", "status"),
                wire.extract_profile_changelog(profiles_df),
            )

    return decode_batch


def get_keyed_alert_log(deployment: Deployment) -> AppendOnlyLog:
    """Return the topic scorer's alert log, including each alert's record key and the profile it was scored against."""
    return AppendOnlyLog(deployment.spark, deployment.alert_log.path, KEYED_ALERT)


def build_topic_scorer(
    records_df: DataFrame,
    deployment: Deployment,
    topics: Topics = DEFAULT_TOPICS,
    settings: RuleSettings = DEFAULT_RULES,
    by_record_time: bool = False,
) -> DataStreamWriter:
    """Build a job that scores the transaction topic against point-in-time profiles and logs amount and travel alerts.

    Set `by_record_time` if `seq` is derived from offsets, which are not comparable across topics.
    """

    def process_batch(
        batch: StatefulBatch, transactions_df: DataFrame, changelog_df: DataFrame
    ) -> None:
        alerts_df = topic_detection.score_records(
            transactions_df, changelog_df, settings, batch.state, by_record_time
        )
        run_concurrently(
            alerts_df.sparkSession,
            lambda: deployment.log_alerts(alerts_df, batch.label),
            lambda: batch.save(supplied.latest_baselines(changelog_df, by_record_time)),
        )

    job_name = "topic_scorer"
    batch_handler = _build_decoding_handler(job_name, deployment, topics, process_batch)
    input_df = _filter_input_topics(records_df, topics)
    lookup_keys_df = input_df.select(col("record_key").alias("account_id"))
    return with_keyed_state(
        input_df,
        ["account_id"],
        BASELINE_STATE,
        deployment.progress(job_name),
        batch_handler,
        lookups=lookup_keys_df,
    )


def build_topic_detector(
    records_df: DataFrame,
    deployment: Deployment,
    topics: Topics = DEFAULT_TOPICS,
    settings: RuleSettings = DEFAULT_RULES,
    by_record_time: bool = False,
    brokers: str | None = None,
) -> DataStreamWriter:
    """Build a job that runs `topic_detection.detect_records` on both input topics and publishes profiles and alerts.

    Set `by_record_time` if `seq` is derived from offsets. The window length must not change across restarts.
    The detector's own profiles take effect immediately, so when reading from a broker, `records_df` should exclude
    the origin `TOPIC_DETECTOR` to avoid consuming them again as stale updates.
    """
    job_name = TOPIC_DETECTOR
    writer = TopicWriter(deployment, topics, brokers, origin=TOPIC_DETECTOR)
    deployment.require_unchanged(f"{job_name}.window_minutes", settings.window_minutes)

    def process_batch(
        batch: StatefulBatch, transactions_df: DataFrame, changelog_df: DataFrame
    ) -> None:
        with topic_detection.detect_records(
            transactions_df, changelog_df, settings, batch.state, by_record_time
        ) as result:
            run_concurrently(
                transactions_df.sparkSession,
                lambda: writer.send(result.profiles, PROFILES_TOPIC, batch.label),
                lambda: writer.send(
                    result.alerts, ALERTS_TOPIC, batch.label, key="record_key"
                ),
                lambda: batch.save(result.state),
            )

    input_df = _filter_input_topics(records_df, topics)
    return with_keyed_state(
        input_df,
        topic_detection.STATE_KEYS,
        topic_detection.DETECTOR_STATE_SCHEMA,
        deployment.progress(job_name),
        _build_decoding_handler(job_name, deployment, topics, process_batch),
        lookups=topic_detection.state_keys(input_df),
    )
