"""Tests for alert join state pruning, checked against a brute-force join. All records are synthetic."""

import random

import pytest
from pyspark.sql.types import IntegerType, StructType

from tests.support import create_arrow_table, assert_same_rows
from txnrisk.schemas import LONG, build_struct
from txnrisk.streaming import pruning
from txnrisk.streaming.enrichment import ENRICHED_ALERT
from txnrisk.streaming.pruning import (
    ALERT,
    TRANSACTION_DETAIL_COLUMNS,
    PAYMENT,
    SETTLED,
)

ROW_SCHEMA = StructType(
    [*ENRICHED_ALERT, *build_struct(time_ms=LONG, period=LONG, role=IntegerType())]
)
SPAN, DISORDER = 5, 2


def make_row(
    seq: int, role: int, transaction_id: str | None, time_ms: int | None
) -> dict:
    payment_fields = {
        "txn_seq": seq,
        "amount": float(seq),
        "merchant": f"m{seq}",
        "country": "US",
    }
    role_fields = (
        payment_fields
        if role == PAYMENT
        else {"alert_seq": seq, "alert_id": f"a{seq}", "reason": "VELOCITY"}
    )
    common_fields = {
        "transaction_id": transaction_id,
        "time_ms": time_ms,
        "period": 0,
        "role": role,
    }
    return dict.fromkeys(ROW_SCHEMA.names) | role_fields | common_fields


def generate_out_of_order_rows(rng: random.Random) -> list[dict]:
    """Generate rows up to DISORDER ms out of order, with duplicate keys on both sides and delays near both join bounds."""
    rows = []
    for txn_index in range(300):
        for role in rng.choices([ALERT, PAYMENT], k=rng.randint(1, 4)):
            delay_ms = rng.choice([-1, 0, 0, 0, 1, SPAN, SPAN + 1])
            rows.append(
                make_row(len(rows), role, f"t{txn_index}", txn_index // 3 + delay_ms)
            )
    return sorted(
        rows, key=lambda row: (row["time_ms"] + rng.randint(0, DISORDER), rng.random())
    )


def run_pruning(rows: list[dict]) -> list[dict]:
    batches = pruning.pruned(
        iter(create_arrow_table(rows, ROW_SCHEMA).to_batches(50)), SPAN, DISORDER
    )
    return [row for batch in batches for row in batch.to_pylist()]


def get_enriched_alerts(rows: list[dict]) -> list[dict]:
    alerts, payments, enriched = (
        [row for row in rows if row["role"] == role]
        for role in (ALERT, PAYMENT, SETTLED)
    )
    for alert in alerts:
        enriched += [
            alert | {name: payment[name] for name in TRANSACTION_DETAIL_COLUMNS}
            for payment in payments
            if payment["transaction_id"] == alert["transaction_id"]
            and 0 <= alert["time_ms"] - payment["time_ms"] <= SPAN
        ] or [alert]
    return [{name: row[name] for name in ENRICHED_ALERT.names} for row in enriched]


@pytest.mark.parametrize("seed", range(20))
def test_results_are_independent_of_batch_boundaries(seed):
    rng = random.Random(seed)
    rows = generate_out_of_order_rows(rng)
    boundaries = sorted(rng.sample(range(len(rows)), 5))
    retained_rows = [
        row
        for start, end in zip([0, *boundaries], [*boundaries, None], strict=True)
        for row in run_pruning(rows[start:end])
    ]
    assert len(retained_rows) < len(rows)
    assert_same_rows(get_enriched_alerts(retained_rows), get_enriched_alerts(rows))


def test_retains_alerts_with_null_join_key_or_timestamp():
    boundary_rows = [
        make_row(seq, role, "t", time_ms)
        for seq, (role, time_ms) in enumerate([(ALERT, 0), (PAYMENT, 0), (PAYMENT, 99)])
    ]
    retained_rows = run_pruning(
        [
            *boundary_rows,
            make_row(3, ALERT, "t", 99),
            make_row(4, ALERT, None, 50),
            make_row(5, ALERT, "other", None),
        ]
    )
    roles_by_seq = {
        row["alert_seq"]: row["role"] for row in retained_rows if row["role"] != PAYMENT
    }
    assert roles_by_seq == {0: ALERT, 3: ALERT, 4: SETTLED, 5: ALERT}


def test_partition_exceeding_buffer_limit_passes_through_unpruned(monkeypatch):
    monkeypatch.setattr(pruning, "MAX_HELD_BYTES", 10_000)
    rows = generate_out_of_order_rows(random.Random(0))
    assert run_pruning(rows) == rows
