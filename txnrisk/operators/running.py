"""Per-key running aggregates that stay parallel under data skew.

Without hot keys this is a single ordinary window. With hot keys it is a two-level prefix scan:

1. A map-side aggregate summarises each segment of a hot key.
2. A prefix scan over those few summaries yields one seed row per segment, aggregating all preceding segments.
3. The seeds are unioned with the input before its only shuffle, and each segment is windowed starting from its seed.

State saved by a previous run is treated as an additional seed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    col,
    collect_list,
    desc,
    element_at,
    flatten,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from txnrisk.operators.columns import with_computed
from txnrisk.operators.folds import Fold, PartitionWindow, Sum
from txnrisk.operators.segments import SEGMENT_COLUMN, Segments
from txnrisk.session import checkpointed

_IS_SEED_COLUMN = "_is_seed"
_PARTITION_HASH_COLUMN = "_lane_hash"

# Block size for scans over many segments. Each scan step copies its array, so longer arrays are scanned in blocks.
SCAN_BLOCK = 256


def with_preceding(
    rows: DataFrame,
    segments: Segments,
    folds: Mapping[str, Fold],
    *,
    start: DataFrame | None = None,
    last_marker: str | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Add one column per fold, aggregating all preceding rows with the same key.

    Args:
        rows: input rows, in any physical order.
        segments: grouping keys and sort order.
        folds: aggregates to compute, keyed by output column name.
        start: initial state, at most one row per key, whose fold columns aggregate everything before `rows`.
        last_marker: name of a boolean column to add, true on the last row of each segment.
        costly_rows: checkpoint `rows` if they would be read twice, which happens when a key is split.
    """
    if costly_rows and segments.cuts:
        rows = checkpointed(rows)
    segmented = rows.withColumns(
        {SEGMENT_COLUMN: segments.number(), _IS_SEED_COLUMN: lit(False)}
    )
    seeds = _build_seed_rows(segmented, segments, folds, start)
    if seeds is not None:
        segmented = segmented.unionByName(
            seeds.withColumn(_IS_SEED_COLUMN, lit(True)), allowMissingColumns=True
        )

    # IDs often share a prefix. Sorting by a hash first lets Spark resolve most comparisons on a single integer.
    shuffle_keys = segments.spread_by() or [SEGMENT_COLUMN]
    segmented = segmented.repartition(*shuffle_keys).withColumn(
        _PARTITION_HASH_COLUMN, xxhash64(*shuffle_keys)
    )
    window = _build_partition_window(
        [_PARTITION_HASH_COLUMN, *shuffle_keys], segments, has_seeds=seeds is not None
    )

    window_columns = {
        name: fold.before(window, col(name)) for name, fold in folds.items()
    }
    if last_marker:
        window_columns[last_marker] = lead(_IS_SEED_COLUMN, default=True).over(
            window.ordered
        )
    result = (
        segmented.withColumns(window_columns)
        .filter(~col(_IS_SEED_COLUMN))
        .drop(SEGMENT_COLUMN, _IS_SEED_COLUMN, _PARTITION_HASH_COLUMN)
    )
    for name, fold in folds.items():
        if (summary := fold.finish(window, col(name))) is not None:
            result = with_computed(result, {name: summary})
    return result


def with_position(
    rows: DataFrame,
    segments: Segments,
    name: str,
    *,
    start: DataFrame | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Add a row number per key in sort order, starting at 1 or continuing after the key's value in `start`."""
    counter = Sum(lit(1))
    counted = with_preceding(
        rows, segments, {name: counter}, start=start, costly_rows=costly_rows
    )
    return counted.withColumn(name, counter.after(col(name)))


def _build_partition_window(
    partition: list[str], segments: Segments, has_seeds: bool
) -> PartitionWindow:
    seed_first = [desc(_IS_SEED_COLUMN)] if has_seeds else []
    ordered = Window.partitionBy(*partition).orderBy(
        *seed_first, *(key.column() for key in segments.order)
    )
    return PartitionWindow(
        ordered,
        ordered.rowsBetween(Window.unboundedPreceding, -1),
        col(_IS_SEED_COLUMN) if has_seeds else None,
    )


def _build_seed_rows(
    rows: DataFrame,
    segments: Segments,
    folds: Mapping[str, Fold],
    start: DataFrame | None,
) -> DataFrame | None:
    """Build one row of initial aggregates for each segment that has preceding rows or saved state."""
    state = (
        None
        if start is None
        else start.select(*segments.keys, lit(0).alias(SEGMENT_COLUMN), *folds)
    )
    if not segments.cuts:
        return state
    is_split = segments.is_split()
    totals = _segment_totals(
        rows.filter(is_split), [SEGMENT_COLUMN, *segments.keys], folds
    )
    if state is None:
        return _preceding_segment_totals(totals, segments, folds)
    return _preceding_segment_totals(
        totals.unionByName(state.filter(is_split)), segments, folds
    ).unionByName(state.filter(~is_split))


def _merge_summaries(folds: Mapping[str, Fold], left: Column, right: Column) -> Column:
    """Merge two structs that hold one partial aggregate per fold."""
    return struct(
        *(
            fold.merge(left[name], right[name]).alias(name)
            for name, fold in folds.items()
        )
    )


def _segment_totals(
    rows: DataFrame, group_keys: list[str], folds: Mapping[str, Fold]
) -> DataFrame:
    grain = [column for fold in folds.values() for column in fold.grain()]
    totals = rows.groupBy(*group_keys, *grain).agg(
        *(fold.total().alias(name) for name, fold in folds.items())
    )
    if not grain:
        return totals
    partials = collect_list(struct(*folds))
    merged = aggregate(
        F.slice(partials, 2, size(partials)),
        partials[0],
        lambda acc, x: _merge_summaries(folds, acc, x),
    )
    return (
        totals.groupBy(*group_keys)
        .agg(merged.alias("total"))
        .select(*group_keys, "total.*")
    )


def _prefix_scan(totals: Column, folds: Mapping[str, Fold]) -> Column:
    """Compute the inclusive prefix scan of an array of totals."""

    def append_merged(acc: Column, total: Column) -> Column:
        return array_append(acc, _merge_summaries(folds, element_at(acc, -1), total))

    return aggregate(
        F.slice(totals, 2, size(totals)), F.slice(totals, 1, 1), append_merged
    )


def _prefix_scan_in_blocks(keys: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    """Add the `_prefix_scan` of `totals` as `running`: scan each block, scan the block totals, then merge the two."""
    offsets = sequence(lit(1), size("totals"), lit(SCAN_BLOCK))
    blocks = transform(
        offsets, lambda start: _prefix_scan(F.slice("totals", start, SCAN_BLOCK), folds)
    )
    scanned = with_computed(keys.filter(size("totals") > 0), {"blocks": blocks})
    block_totals = transform("blocks", lambda block: element_at(block, -1))
    with_carries = with_computed(
        scanned, {"carries": _prefix_scan(block_totals, folds)}
    )

    def apply_carry(block: Column, index: Column) -> Column:
        merged = transform(
            block,
            lambda total: _merge_summaries(folds, col("carries")[index - 1], total),
        )
        return when(index == 0, block).otherwise(merged)

    return with_carries.withColumn("running", flatten(transform("blocks", apply_carry)))


def _preceding_segment_totals(
    totals: DataFrame, segments: Segments, folds: Mapping[str, Fold]
) -> DataFrame:
    """Return the merged totals of all preceding segments, for each segment except a key's first.

    `Segments` bounds the number of segments, and therefore the size of the collected arrays.
    """
    partials = sort_array(
        collect_list(struct(SEGMENT_COLUMN, struct(*folds).alias("total")))
    )
    per_key = totals.groupBy(*segments.keys).agg(partials.alias("parts"))
    next_segment_ids = F.slice("parts", 2, size("parts"))[SEGMENT_COLUMN]
    per_key = with_computed(
        per_key, {"later": next_segment_ids, "totals": col("parts.total")}
    ).drop("parts")
    if len(segments.cuts) > SCAN_BLOCK:
        scanned = _prefix_scan_in_blocks(per_key, folds)
    else:
        scanned = per_key.withColumn("running", _prefix_scan(col("totals"), folds))
    return (
        scanned.select(
            *segments.keys,
            inline(arrays_zip("later", "running")).alias(SEGMENT_COLUMN, "past"),
        )
        .filter(isnotnull(SEGMENT_COLUMN))
        .select(*segments.keys, SEGMENT_COLUMN, "past.*")
    )
