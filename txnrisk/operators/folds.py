"""Mergeable running aggregates, which allow a hot key's history to be split into segments."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lag,
    last,
    lit,
    struct,
    when,
)

from txnrisk.functions import moments


@dataclass(frozen=True)
class PartitionWindow:
    """Window specs for one segment of one key, which a single task processes in order.

    Attributes:
        ordered: the ordered window over the partition.
        earlier: the same window, framed to all rows preceding the current row.
        is_seed: true on a partition's first row if it is a seed row, which carries the aggregate state of all prior
            history; None if no partition has a seed row.
    """

    ordered: WindowSpec
    earlier: WindowSpec
    is_seed: Column | None = None

    def seeded(self, value: Column, seed: Column | None) -> Column:
        """Return `seed` for seed rows and `value` otherwise."""
        return (
            value if self.is_seed is None else when(self.is_seed, seed).otherwise(value)
        )


class Fold(ABC):
    """Mergeable aggregate over a column's non-null values. Its state is null if there are no values."""

    def __init__(self, value: Column | str) -> None:
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def total(self) -> Column:
        """Return the aggregate expression for a group of rows with the same `grain` values."""

    @abstractmethod
    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates. Must be commutative."""

    @abstractmethod
    def before(self, window: PartitionWindow, seed: Column) -> Column:
        """Return a window expression over the preceding rows and the seed row's `seed` state, as input to `finish`."""

    def finish(self, window: PartitionWindow, window_result: Column) -> Column | None:
        """Convert the result of `before` to an aggregate state, or return None if no conversion is needed.

        This is a separate step because Spark re-evaluates a window function each time an expression references it.
        """
        return None

    def grain(self) -> list[Column]:
        """Return the extra grouping columns required by `total`."""
        return []

    def after(self, state: Column) -> Column:
        """Return `state` updated with the current row."""
        return self.merge(state, self.value)


class Sum(Fold):
    """Running sum."""

    def total(self) -> Column:
        return F.sum(self.value)

    def merge(self, left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    def before(self, window: PartitionWindow, seed: Column) -> Column:
        return F.sum(window.seeded(self.value, seed)).over(window.earlier)


class Greatest(Fold):
    """Running maximum."""

    def total(self) -> Column:
        return F.max(self.value)

    def merge(self, left: Column, right: Column) -> Column:
        return greatest(left, right)

    def before(self, window: PartitionWindow, seed: Column) -> Column:
        return F.max(window.seeded(self.value, seed)).over(window.earlier)


class Latest(Greatest):
    """Last non-null value. Must be a struct that starts with the sort keys, so the last value is also the maximum."""

    def before(self, window: PartitionWindow, seed: Column) -> Column:
        return last(window.seeded(self.value, seed), ignorenulls=True).over(
            window.earlier
        )


class PreviousRow(Greatest):
    """Selected columns of the previous row, as a struct that starts with the sort keys, which must be non-null."""

    def __init__(self, *columns: str, order: Sequence[str] = ("seq",)) -> None:
        self._names = list(dict.fromkeys([*order, *columns]))
        super().__init__(struct(*self._names))

    def before(self, window: PartitionWindow, seed: Column) -> Column:
        values = {name: window.seeded(col(name), seed[name]) for name in self._names}
        return struct(
            *(
                lag(value).over(window.ordered).alias(name)
                for name, value in values.items()
            )
        )

    def finish(self, window: PartitionWindow, window_result: Column) -> Column:
        return when(window_result[self._names[0]].isNotNull(), window_result)


class Moments(Fold):
    """Running count, sum, mean and variance statistics."""

    def total(self) -> Column:
        return moments.of_group(self.value)

    def merge(self, left: Column, right: Column) -> Column:
        return moments.merge(left, right)

    def before(self, window: PartitionWindow, seed: Column) -> Column:
        """Aggregate preceding rows and attach the seed for `finish` to merge, as Spark's variance cannot be seeded."""
        stats = moments.moment_aggregates(
            window.seeded(self.value, None), window.earlier
        )
        return (
            stats
            if window.is_seed is None
            else stats.withField("seed", first(seed).over(window.earlier))
        )

    def finish(self, window: PartitionWindow, window_result: Column) -> Column:
        return moments.from_aggregates(
            window_result, None if window.is_seed is None else window_result["seed"]
        )

    def after(self, state: Column) -> Column:
        return moments.merge(state, moments.from_value(self.value))


class OpenWindow(Fold):
    """The `start` and row `count` of the latest time window seen. All older windows are closed."""

    @staticmethod
    def _summary(start: Column, count: Column) -> Column:
        return struct(start.alias("start"), count.cast("long").alias("count"))

    def grain(self) -> list[Column]:
        return [self.value]

    def total(self) -> Column:
        return self._summary(F.max(self.value), F.count(self.value))

    def merge(self, left: Column, right: Column) -> Column:
        combined = self._summary(left["start"], left["count"] + right["count"])
        return when(left["start"] == right["start"], combined).otherwise(
            greatest(left, right)
        )

    def before(self, window: PartitionWindow, seed: Column) -> Column:
        """Count the open window's rows as the running on-time count minus its value when the window opened."""
        start = window.seeded(self.value, seed["start"])
        row_count = window.seeded(lit(1), seed["count"])
        latest_start = F.max(start).over(window.earlier)
        on_time_count = F.sum(when(start < latest_start, 0).otherwise(row_count)).over(
            window.earlier
        )
        count_at_open = F.max(
            when(start > latest_start, on_time_count).otherwise(0)
        ).over(window.earlier)
        return self._summary(latest_start, on_time_count - count_at_open)

    def finish(self, window: PartitionWindow, window_result: Column) -> Column:
        return when(window_result["start"].isNotNull(), window_result)

    def after(self, state: Column) -> Column:
        return self.merge(state, self._summary(self.value, lit(1)))

    def count(self, state: Column) -> Column:
        """Return the current row's number within its time window, or null if that window is already closed."""
        is_first = state.isNull() | (state["start"] < self.value)
        return when(is_first, 1).when(state["start"] == self.value, state["count"] + 1)
