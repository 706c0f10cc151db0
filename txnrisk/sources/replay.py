"""Replay of stored logs through streaming jobs, for testing and reprocessing."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.session import run_concurrently, get_shuffle_partitions
from txnrisk.sources.folders import TempDirectory
from txnrisk.sources.tables import stream_files

MIN_BATCHES_CONFIG_KEY = "spark.txnrisk.replay.minDeliveries"
MIN_BATCHES = 2

# Approximate maximum rows per shuffle partition in a batch. Larger logs are split into more batches.
PARTITION_ROWS = 1_000_000

# Each batch targets one file per shuffle partition. This lower bound on `maxRecordsPerFile` limits small files.
MIN_FILE_ROWS = 20_000


def drain(*jobs: DataStreamWriter) -> None:
    """Run the jobs sequentially, resuming each from its checkpoint until all available data is processed."""
    for job in jobs:
        job.trigger(availableNow=True).start().awaitTermination()


def catch_up(*jobs: DataStreamWriter) -> None:
    """Like `drain`, but also process data that arrives mid-run. Suited to stateful jobs with rate-limited sources."""
    for job in jobs:
        query = job.trigger(processingTime="0 seconds").start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()


class Replay:
    """Splits logs into consecutive ranges of an ordering column and feeds them to file streams batch by batch.

    Batches are staged in a temporary directory, which is deleted when the `with` block exits.

    Attributes:
        streams: one streaming DataFrame per log, with that log's schema.
    """

    def __init__(self, *logs: DataFrame, order: Column | str = "seq") -> None:
        """Stage `logs`, splitting all of them at the same boundaries of the integer column `order`."""
        spark = logs[0].sparkSession
        order = col(order) if isinstance(order, str) else order
        row_count = sum(df.count() for df in logs)
        num_partitions = get_shuffle_partitions(spark)
        self._deliveries = max(
            math.ceil(row_count / (PARTITION_ROWS * num_partitions)),
            int(spark.conf.get(MIN_BATCHES_CONFIG_KEY, str(MIN_BATCHES))),
        )
        self._delivered = 0
        self._folder = TempDirectory(spark)
        batch_index = _get_range_index(
            order,
            _compute_range_boundaries(
                [df.select(order) for df in logs], self._deliveries
            ),
        )
        max_rows_per_file = max(
            MIN_FILE_ROWS, row_count // self._deliveries // num_partitions
        )

        def stage_log(log_index: int, df: DataFrame) -> DataFrame:
            writer = df.withColumn("delivery", batch_index).write.option(
                "maxRecordsPerFile", max_rows_per_file
            )
            writer.partitionBy("delivery").parquet(self._folder / f"staged-{log_index}")
            return stream_files(
                spark, self._folder.create(f"inbox-{log_index}"), df.schema
            )

        self.streams = run_concurrently(
            spark, *(partial(stage_log, i, df) for i, df in enumerate(logs))
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def feed(self, *jobs: DataStreamWriter, up_to: float = 1.0) -> None:
        """Replay batches until the fraction `up_to` of the total is reached, draining the jobs after each batch."""
        while self._delivered < math.floor(up_to * self._deliveries):
            for log_index in range(len(self.streams)):
                staging_dir = f"staged-{log_index}/delivery={self._delivered}"
                if self._folder.contains(staging_dir):
                    self._folder.rename(
                        staging_dir, f"inbox-{log_index}/{self._delivered}"
                    )
            self._delivered += 1
            drain(*jobs)


def split_by_seq_range(df: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split a log into `seq` ranges of roughly equal size, using filters that support predicate pushdown."""
    seq = col("seq")
    predicates = [
        lit(False),
        *(
            seq <= bound
            for bound in _compute_range_boundaries([df.select(seq)], num_ranges)
        ),
        lit(True),
    ]
    return [
        df.filter(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in pairwise(predicates)
    ]


def _compute_range_boundaries(
    columns: Sequence[DataFrame], num_ranges: int
) -> list[int]:
    """Compute inclusive upper bounds that split the union of single-column DataFrames into roughly equal ranges."""
    values_df = reduce(DataFrame.union, columns).toDF("value")
    if num_ranges < 2:
        return []
    quantiles = percentile_approx(
        "value", [i / num_ranges for i in range(1, num_ranges)], 50 * num_ranges
    )
    boundaries = (
        values_df.coalesce(get_shuffle_partitions(values_df.sparkSession))
        .agg(quantiles)
        .first()[0]
    )
    return boundaries or [0] * (num_ranges - 1)


def _get_range_index(value: Column, cuts: Sequence[int]) -> Column:
    """Return the zero-based index of the range containing `value`, given the inclusive upper bounds `cuts`."""
    return size(
        F.filter(lit(list(cuts)).cast("array<long>"), lambda bound: bound < value)
    )
