"""Queries over stored alerts: filtering, pagination, account searches and the latest-alerts feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    unix_millis,
    when,
)

from txnrisk.operators.running import with_position
from txnrisk.operators.segments import Segments, SortKey, skew_join
from txnrisk.schemas import ALERT
from txnrisk.session import checkpointed

# Values that disable the reason filter, in addition to null.
ANY_REASON = ("", "ALL")

NEWEST_FIRST = (SortKey("detected_at", descending=True),)
PAGE_SIZE = 20
FEED_LENGTH = 50

# Pages that end within this many rows use a top-k query; deeper pages use distributed ranking.
TOP_K_ROWS = 1_000

# Broadcast up to this many searches, so that only matching alerts are shuffled.
MAX_BROADCAST_SEARCHES = 100_000


def _passes_filters(reason: Column, min_risk_pct: Column) -> Column:
    reason_matches = (
        reason.isNull() | reason.isin(*ANY_REASON) | (col("reason") == reason)
    )
    return reason_matches & (
        min_risk_pct.isNull() | (col("risk_score") * 100 >= min_risk_pct)
    )


def filter_by_account(alerts: DataFrame, account_id: str) -> DataFrame:
    """Return all alerts for an account. The id match is case- and whitespace-sensitive."""
    return alerts.filter(col("account_id") == account_id)


def filter_by_reason_and_risk(
    alerts: DataFrame,
    reason: str | None = None,
    min_risk_pct: float | str | None = None,
) -> DataFrame:
    """Filter alerts by reason and minimum risk percentage. An empty value, or reason `ALL`, disables that filter."""
    threshold = None if min_risk_pct in (None, "") else float(min_risk_pct)
    return alerts.filter(_passes_filters(lit(reason), lit(threshold)))


def _top_n(rows: DataFrame, order: Sequence[SortKey], length: int) -> DataFrame:
    """Return the top `length` rows with their `list_position`. Each task emits at most `length` rows."""
    sort_columns = [key.column() for key in order]
    position = row_number().over(Window.orderBy(*sort_columns)).cast("long")
    return (
        rows.orderBy(*sort_columns)
        .limit(length)
        .select(position.alias("list_position"), "*")
    )


def latest(
    alert_log: DataFrame, length: int = FEED_LENGTH, by_record_time: bool = False
) -> DataFrame:
    """Return the latest records by arrival order, newest first. Alerts are not deduplicated.

    The detector assigns the same `seq` to all alerts for a payment, so `alert_id` breaks ties. With `by_record_time`,
    `record_ts` determines arrival order and `seq` is only a tiebreaker.
    """
    arrival_columns = ["record_ts", "seq"] if by_record_time else ["seq"]
    return _top_n(
        alert_log,
        [
            *(SortKey(name, descending=True) for name in arrival_columns),
            SortKey("alert_id"),
        ],
        length,
    )


def page(
    alerts: DataFrame,
    number: int = 0,
    size: int = PAGE_SIZE,
    sort: Sequence[SortKey] = NEWEST_FIRST,
) -> DataFrame:
    """Return page `number` (0-based) of the sorted alerts, with the total alert and page counts on every row.

    `alert_id` breaks ties, so pages never overlap. An out-of-range page is a single row with only the totals set.
    """
    if number < 0 or size < 1:
        raise ValueError(
            "the page number must not be negative, and the size must be positive"
        )
    if unknown_columns := {key.name for key in sort} - set(ALERT.names):
        raise ValueError(f"cannot sort alerts by {sorted(unknown_columns)}")
    sort_keys: dict[str, SortKey] = {}
    for key in (*sort, SortKey("alert_id")):
        sort_keys.setdefault(key.name, key)

    total = alerts.count()
    first_position = number * size + 1
    last_position = min((number + 1) * size, total)
    if first_position > total:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in ALERT
        )
        page_rows = alerts.sparkSession.range(1).select(
            lit(None).cast("long").alias("list_position"), *null_columns
        )
    elif last_position <= TOP_K_ROWS:
        page_rows = _top_n(alerts, list(sort_keys.values()), last_position).filter(
            col("list_position") >= first_position
        )
    else:
        ranked = with_position(
            alerts,
            Segments.plan(alerts, [], list(sort_keys.values()), total),
            "list_position",
        )
        page_rows = ranked.filter(
            col("list_position").between(first_position, last_position)
        )
    return page_rows.select(
        "list_position",
        *ALERT.names,
        lit(total).cast("long").alias("total_elements"),
        lit((total + size - 1) // size).cast("long").alias("total_pages"),
    )


def drilldown(alerts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Run a batch of account searches, each with its own filters and sort order.

    A search sorts by `risk_score`, `reason` or (by default) `detected_at`, descending unless it specifies `asc`.
    `account_total` is the account's alert count before filtering.
    """
    searches = lookups.filter(col("account_id") != "")
    should_broadcast = lookups.count() <= MAX_BROADCAST_SEARCHES

    def join_alerts(table: DataFrame, how: str) -> DataFrame:
        if should_broadcast:
            return alerts.join(broadcast(table), "account_id", how)
        return skew_join(
            alerts, table, Segments.plan(alerts, ["account_id"], ["alert_id"]), how
        )

    account_totals = (
        join_alerts(searches, "left_semi")
        .groupBy("account_id")
        .agg(count("*").alias("account_total"))
    )
    matches = join_alerts(
        checkpointed(searches.join(account_totals, "account_id")), "inner"
    )

    # All searches share one sort order: each populates only its own sort column and leaves the others null.
    is_ascending = col("sort_order").eqNullSafe("asc")
    sort_by_reason = col("sort_column").eqNullSafe("reason")
    numeric_key = when(col("sort_column") == "risk_score", col("risk_score")).otherwise(
        unix_millis("detected_at")
    )
    sortable = matches.filter(
        _passes_filters(col("reason_filter"), col("min_risk_pct"))
    ).withColumns(
        {
            "signed_number": when(
                ~sort_by_reason, when(is_ascending, numeric_key).otherwise(-numeric_key)
            ),
            "rising_reason": when(sort_by_reason & is_ascending, col("reason")),
            "falling_reason": when(sort_by_reason & ~is_ascending, col("reason")),
        }
    )
    sort_keys = [
        "signed_number",
        "rising_reason",
        SortKey("falling_reason", descending=True),
        "alert_id",
    ]
    sortable = checkpointed(sortable)
    ranked = with_position(
        sortable, Segments.plan(sortable, ["lookup_id"], sort_keys), "list_position"
    )
    return ranked.select("lookup_id", "list_position", *ALERT.names, "account_total")
