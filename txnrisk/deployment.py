"""Storage layout for a deployment's outputs, state and checkpoints."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.times import now
from txnrisk.schemas import ALERT, ALERT_LOG, SEQUENCED_PROFILE
from txnrisk.session import get_unique_work_dir
from txnrisk.sources.folders import Directory
from txnrisk.sources.json_lines import ALERT_EVENT
from txnrisk.sources.outputs import AppendOnlyLog, KeyedTable


@dataclass(frozen=True)
class Deployment:
    """Paths and tables stored under `root`. Deployments with different roots are fully isolated."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Deployment":
        """Create an empty deployment in the session's shared working directory."""
        return cls(spark, get_unique_work_dir(spark, name))

    def path(self, name: str) -> str:
        """Return the directory for the named output."""
        return f"{self.root}/{name}"

    def progress(self, job_name: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return self.path(f"progress/{job_name}")

    def environment(self, name: str) -> "Deployment":
        """Return the nested deployment for an environment, such as `prod` or `staging`."""
        return Deployment(self.spark, self.path(name))

    def first_value(self, setting: str, value: int) -> int:
        """Return the initial value of a setting that saved state depends on, persisting `value` on first use."""
        setting_dir = Directory(self.spark, self.path(f"settings/{setting}"))
        if not setting_dir.names_in():
            setting_dir.create(str(value))
        return int(setting_dir.names_in()[0])

    def require_unchanged(self, setting: str, value: int) -> None:
        """Raise `ValueError` if `value` differs from the setting's persisted `first_value`."""
        if (initial_value := self.first_value(setting, value)) != value:
            raise ValueError(
                f"the state under {self.root} was built with {setting} = {initial_value}, not {value}"
            )

    @property
    def profile_changelog(self) -> AppendOnlyLog:
        """Append-only log of all profile updates."""
        return AppendOnlyLog(
            self.spark, self.path("profile_changelog"), SEQUENCED_PROFILE
        )

    @property
    def alert_log(self) -> AppendOnlyLog:
        """Append-only log of all raised alerts."""
        return AppendOnlyLog(self.spark, self.path("alert_log"), ALERT_LOG)

    @property
    def alert_table(self) -> KeyedTable:
        """Table of stored alerts, keyed by `alert_id`."""
        return KeyedTable(self.spark, self.path("alert_table"), ALERT, ["alert_id"])

    @property
    def feed(self) -> AppendOnlyLog:
        """Append-only log with one JSON event per stored alert record."""
        return AppendOnlyLog(self.spark, self.path("feed"), ALERT_EVENT)

    @property
    def models(self) -> str:
        """Directory of saved fraud models."""
        return self.path("models")

    def log_alerts(self, alerts: DataFrame, label: str) -> None:
        """Append alerts to the alert log with a publication timestamp. Extra columns are preserved."""
        timestamped_alerts = alerts.withColumn("record_ts", now())
        AppendOnlyLog(
            self.spark, self.alert_log.path, timestamped_alerts.schema
        ).append(timestamped_alerts, label)

    def quarantine(self, job_name: str, rejected: DataFrame, label: str) -> None:
        """Append rejected rows to the job's quarantine log."""
        AppendOnlyLog(
            self.spark, self.path(f"quarantine/{job_name}"), rejected.schema
        ).append(rejected, label)
