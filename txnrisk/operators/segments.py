"""Hot key splitting to mitigate data skew in windows and joins.

Hot keys are detected from a small sample and range-partitioned into segments along their sort order. All other keys
stay unsplit, in segment 0. Segment boundaries only affect load balancing, never results, so they can be planned on
any cheaper table with a similar distribution, such as an unfiltered log.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from txnrisk.session import get_shuffle_partitions

SEGMENT_COLUMN = "_segment"

# The table is divided into equal shares, and the size of one share is the hot key threshold. There are several
# shares per shuffle partition, capped so that the threshold never drops below the minimum size worth splitting.
SHARES_PER_PARTITION = 8
MAX_SHARES = 8_192
MIN_HOT_ROWS = 65_536
MIN_HOT_ROWS_SETTING = "spark.txnrisk.minHotKeyRows"

# Segments are smaller than a share, so that hash partitioning distributes the load evenly.
SEGMENTS_PER_SHARE = 4
SAMPLES_PER_SHARE = 32


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort last in both directions."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        """Return the sort expression."""
        return (
            desc_nulls_last(self.name) if self.descending else asc_nulls_last(self.name)
        )

    def reaches(self, bound: Column) -> Column:
        """Check whether the row's value sorts at or after `bound`."""
        value = col(self.name)
        return coalesce(
            value <= bound if self.descending else value >= bound, value.isNull()
        )


class SegmentBoundary(NamedTuple):
    """The start of a segment: its key hash, and a JSON object holding that hash and the sort values."""

    key_hash: int
    point: str


@dataclass(frozen=True)
class Segments:
    """Grouping keys, a sort order and the boundaries that split hot keys. Create instances with `plan`."""

    keys: tuple[str, ...]
    order: tuple[SortKey, ...]
    cuts: tuple[SegmentBoundary, ...] = ()
    point_type: StructType | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str | SortKey],
        row_count: int | None = None,
    ) -> "Segments":
        """Sample `df` and compute segment boundaries for every key that exceeds a fraction of one shuffle partition.

        Only the boundaries are collected to the driver: at most about `MAX_SHARES * SEGMENTS_PER_SHARE`, regardless
        of table size.

        Args:
            df: a DataFrame with the key and sort columns.
            keys: grouping columns. If empty, the whole table is treated as one key.
            order: sort columns. Must be unique within a key, because tied rows cannot be split across segments.
            row_count: number of rows in `df`, if known. An estimate is sufficient.
        """
        keys = tuple(keys)
        order = tuple(SortKey(key) if isinstance(key, str) else key for key in order)
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
        share_count = min(
            row_count // min_hot_rows,
            SHARES_PER_PARTITION * get_shuffle_partitions(spark),
            MAX_SHARES,
        )
        if share_count < 2:
            return cls(keys, order)

        sample_size = min(row_count, share_count * SAMPLES_PER_SHARE)
        stride = min(
            sample_size // share_count, SAMPLES_PER_SHARE // SEGMENTS_PER_SHARE
        )
        points = df.select(
            _key_hash(keys).alias("key_hash"), *(key.name for key in order)
        )
        key_window = Window.partitionBy("key_hash")
        bounds = (
            points.sample(sample_size / row_count, seed=0)
            .select(
                "key_hash",
                (
                    row_number().over(
                        key_window.orderBy(*(key.column() for key in order))
                    )
                    - 1
                ).alias("rank"),
                count("*").over(key_window).alias("samples"),
                to_json(struct("*")).alias("point"),
            )
            .filter(
                f"samples > {sample_size // share_count} AND rank > 0 AND rank % {stride} = 0"
            )
            .collect()
        )
        return cls(
            keys,
            order,
            tuple(SegmentBoundary(row.key_hash, row.point) for row in sorted(bounds)),
            points.schema,
        )

    def is_split(self) -> Column:
        """Check whether the row's key is split into multiple segments."""
        return _key_hash(self.keys).isin(
            sorted({bound.key_hash for bound in self.cuts})
        )

    def number(self) -> Column:
        """Return the row's segment ID: 0 for an unsplit key, otherwise positive and non-decreasing in sort order."""
        if not self.cuts:
            return lit(0)

        def is_at_or_after(bound: Column) -> Column:
            *leading_keys, last_key = self.order
            condition = last_key.reaches(bound[last_key.name])
            for key in reversed(leading_keys):
                value = bound[key.name]
                condition = when(value.eqNullSafe(col(key.name)), condition).otherwise(
                    key.reaches(value)
                )
            return condition

        return when(self.is_split(), self._segment_after(is_at_or_after)).otherwise(0)

    def spread_by(self) -> list[str]:
        """Return the shuffle keys to use after `assign` or `replicate`."""
        return [*self.keys, SEGMENT_COLUMN] if self.cuts else list(self.keys)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the segment ID column, if any key is split."""
        return df.withColumn(SEGMENT_COLUMN, self.number()) if self.cuts else df

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every segment of its key."""
        if not self.cuts:
            return df
        first_id = self._segment_after(lambda _: lit(False))
        last_id = self._segment_after(lambda _: lit(True))
        segment_ids = when(self.is_split(), sequence(first_id, last_id)).otherwise(
            lit([0])
        )
        return df.withColumn(SEGMENT_COLUMN, explode(segment_ids))

    def _segment_after(self, predicate: Callable[[Column], Column]) -> Column:
        """Binary search for the segment following the last boundary of the row's key that satisfies `predicate`."""
        bounds = from_json(
            lit(f"[{','.join(bound.point for bound in self.cuts)}]"),
            ArrayType(self.point_type),
        )
        steps = lit([1 << bit for bit in reversed(range(len(self.cuts).bit_length()))])

        def binary_search(key_hash: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                probe = index + step
                bound = get(bounds, probe)
                can_advance = when(
                    bound["key_hash"] == key_hash, predicate(bound)
                ).otherwise(bound["key_hash"] < key_hash)
                return when(can_advance, probe).otherwise(index)

            return aggregate(steps, lit(-1), advance) + 2

        # Pass the hash as a lambda argument so that it is computed once per row instead of once per step.
        return transform(array(_key_hash(self.keys)), binary_search)[0]


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def skew_join(
    df: DataFrame, lookup: DataFrame, segments: Segments, how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table with few rows per key, distributing each hot key of `df` across its segments.

    Only lookup rows for hot keys are replicated, once per segment. `how` must not be a right or full outer join.
    """
    return (
        segments.assign(df)
        .join(segments.replicate(lookup), segments.spread_by(), how)
        .drop(SEGMENT_COLUMN)
    )
