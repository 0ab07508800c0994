import random
from datetime import date, timedelta

from ledgermill.plans.matching.transfers import (
    MONTHLY_TABLE,
    QUARANTINE_TABLE,
    TRANSFERS_TABLE,
    transfers_between_accounts,
)
from tests.support import assert_rows, write_bank_tables


def leg(
    leg_id: int,
    account_id: str,
    direction: str,
    counterparty_id: str,
    offset_days: int,
    amount: float = 5.0,
) -> tuple:
    return (
        leg_id,
        leg_id,
        account_id,
        counterparty_id,
        direction,
        (date(2024, 1, 1) + timedelta(days=offset_days)).isoformat(),
        amount,
    )


def reference_pair_legs(legs: list[tuple]) -> list[tuple[int, int]]:
    sorted_legs = sorted(legs, key=lambda row: (row[5], row[0]))
    unmatched_in_legs = [row for row in sorted_legs if row[4] == "in"]
    pairs = []
    for (
        leg_id,
        _,
        account_id,
        counterparty_id,
        direction,
        leg_date,
        amount,
    ) in sorted_legs:
        for candidate in unmatched_in_legs if direction == "out" else ():
            delay = date.fromisoformat(candidate[5]) - date.fromisoformat(leg_date)
            if (candidate[3], candidate[2], candidate[6]) == (
                account_id,
                counterparty_id,
                amount,
            ) and 0 <= delay.days <= 3:
                pairs.append((leg_id, candidate[0]))
                unmatched_in_legs.remove(candidate)
                break
    return pairs


def test_leg_pairs_match_fifo_reference(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    choices = ("aaabc", ["in", "out"], "aaabc", range(90), [0.0, 1.0])
    legs = [leg(leg_id, *map(rng.choice, choices)) for leg_id in range(1500)]
    transfers_between_accounts(
        spark, write_bank_tables(tmp_path / "bank", transfer_legs=legs), str(tmp_path)
    )
    expected = reference_pair_legs(legs)
    assert_rows(
        spark.read.parquet(str(tmp_path / TRANSFERS_TABLE)).select(
            "out_leg_id", "in_leg_id"
        ),
        expected,
    )
    assert spark.read.parquet(str(tmp_path / QUARANTINE_TABLE)).count() == len(
        legs
    ) - 2 * len(expected)


def test_aggregates_transfers_and_quarantines_unmatched_or_invalid_legs(
    spark, tmp_path
):
    legs = [
        *(leg(1, "a", "out", "b", 30), leg(2, "b", "in", "a", 33)),
        *(leg(3, "b", "out", "a", 5, 1.5), leg(4, "a", "in", "b", 5, 1.5)),
        *(leg(5, "a", "out", "shared", 5), leg(6, "shared", "in", "a", 6)),
        *(leg(7, "a", "out", "b", 10), leg(8, "b", "in", "a", 14)),
        *(
            leg(9, "a", "OUT", "b", 10),
            leg(10, "NA", "out", "b", 10),
            (11, 11, "a", "b", "out", "2024-02-30", 5.0),
        ),
    ]
    owners = [("a", "ann"), ("b", "bo"), ("shared", "ann"), ("shared", "bo")]
    data_dir = write_bank_tables(
        tmp_path / "bank",
        transfer_legs=legs,
        bank_accounts=[(*row, "savings", 0.0) for row in owners],
    )
    expected = [
        ("ann", "bo", "2024-01", 1, 1, 5.0, 1.5, -3.5),
        ("bo", "ann", "2024-01", 1, 1, 1.5, 5.0, 3.5),
        ("ann", None, "2024-01", 1, 0, 5.0, 0.0, -5.0),
        (None, "ann", "2024-01", 0, 1, 0.0, 5.0, 5.0),
    ]
    assert_rows(transfers_between_accounts(spark, data_dir, str(tmp_path)), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / QUARANTINE_TABLE)).select(
        "leg_id", "reason"
    )
    assert_rows(
        quarantined_df,
        enumerate(
            ["unpaired", "unpaired", "bad_direction", "missing_cell", "bad_date"], 7
        ),
    )
    monthly_df = spark.read.parquet(str(tmp_path / MONTHLY_TABLE)).filter(
        "account_id = 'a'"
    )
    assert_rows(monthly_df, [("a", "2024-01", 2, 1, 10.0, 1.5)])


def test_empty_input_returns_no_transfers(spark, empty_bank):
    assert transfers_between_accounts(spark, empty_bank).collect() == []
