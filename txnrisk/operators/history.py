"""Per-account running aggregates over prior transactions, in arrival order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txnrisk.functions.moments import MOMENTS_SCHEMA
from txnrisk.functions.times import window_start
from txnrisk.operators.folds import Fold, Moments, OpenWindow, PreviousRow
from txnrisk.operators.keyed import latest_by_key
from txnrisk.operators.running import with_preceding
from txnrisk.operators.segments import Segments, skew_join
from txnrisk.operators.validation import valid_transactions
from txnrisk.schemas import LONG, STRING, TIMESTAMP, build_struct

OPEN_WINDOW_SCHEMA = build_struct(start=TIMESTAMP, count=LONG)

# All per-account state required by the rules, as of the transaction identified by `seq`.
ACCOUNT_STATE_SCHEMA = build_struct(
    account_id=STRING,
    seq=LONG,
    spending=MOMENTS_SCHEMA,
    previous=build_struct(seq=LONG, ts=TIMESTAMP, country=STRING),
    open_window=OPEN_WINDOW_SCHEMA,
)

SEGMENT_END_COLUMN = "closes_segment"


def velocity_window(minutes: int) -> OpenWindow:
    """Return the fold that counts an account's transactions in its latest time window."""
    return OpenWindow(window_start("ts", minutes))


def account_folds(
    window_minutes: int, order: Sequence[str] = ("seq",)
) -> dict[str, Fold]:
    """Return the folds that compute the aggregates in `ACCOUNT_STATE_SCHEMA`."""
    return {
        "spending": Moments("amount"),
        "previous": PreviousRow("ts", "country", order=order),
        "open_window": velocity_window(window_minutes),
    }


def segment_by_arrival(log: DataFrame, row_count: int | None = None) -> Segments:
    """Plan segments keyed by account and sorted in arrival order."""
    return Segments.plan(log, ["account_id"], ["seq"], row_count)


def with_history(log: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    """Return valid transactions with `folds` aggregated over each account's prior valid transactions."""
    return with_preceding(valid_transactions(log), segment_by_arrival(log), folds)


def split_overlap(
    log: DataFrame,
    state: DataFrame,
    row_count: int | None = None,
    seq_bounds: Sequence[int | None] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Split `log` into new rows and rows already covered by `state`, adding `rejection` and `saved_seq` to the latter.

    Usually the entire log is newer than all saved state. That case is checked first, skipping the join and returning
    None for the overlap. The check needs no scan if `seq_bounds` gives the min `seq` of `log` and the max of `state`.
    """
    seqs = log.select("seq").unionByName(
        state.select(col("seq").alias("saved_seq")), allowMissingColumns=True
    )
    min_seq, max_saved_seq = (
        seq_bounds or seqs.agg(F.min("seq"), F.max("saved_seq")).first()
    )
    if min_seq is None or max_saved_seq is None or max_saved_seq < min_seq:
        return log, None
    saved_seqs = state.filter(col("seq") >= min_seq).select(
        "account_id", col("seq").alias("saved_seq")
    )
    joined = skew_join(
        valid_transactions(log), saved_seqs, segment_by_arrival(log, row_count), "left"
    )
    is_processed = (col("seq") <= col("saved_seq")).eqNullSafe(True)
    overlap = joined.filter(is_processed).withColumn(
        "rejection", lit("already_counted")
    )
    return joined.filter(~is_processed).select(log.columns), overlap


def with_incremental_history(
    log: DataFrame,
    folds: Mapping[str, Fold],
    state: DataFrame | None,
    row_count: int | None = None,
) -> DataFrame:
    """Compute history like `with_history`, resuming from `state`. Use `get_final_state` to get the updated state."""
    segments = segment_by_arrival(log, row_count)
    return with_preceding(
        valid_transactions(log),
        segments,
        folds,
        start=state,
        last_marker=SEGMENT_END_COLUMN,
    )


def get_final_state(history: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    """Return each account's state after its last row in `history`."""
    state_cols = (fold.after(col(name)).alias(name) for name, fold in folds.items())
    return latest_by_key(
        history.filter(SEGMENT_END_COLUMN).select("account_id", "seq", *state_cols),
        ["account_id"],
    )
