"""Incrementally refresh stored reports with the feed's inserts and corrections, updating only affected groups.

Each refresh takes the full feed to date and recomputes the affected groups instead of incrementing them, so it
is idempotent. The ledger, accounts and customers must be the ones the table was created from; if they change,
create a new table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from ledgermill.functions.columns import any_of
from ledgermill.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    amount_if_type,
    to_exact_decimal,
    has_type,
    exceeds_decimal_limit,
    round_to_cents,
)
from ledgermill.operators.compare import multiset_difference
from ledgermill.operators.frames import stack
from ledgermill.operators.pruning import prefilter_by_keys, split_by_keys
from ledgermill.operators.skew import skew_join
from ledgermill.plans.feed import filter_complete_deliveries, get_latest_deliveries
from ledgermill.plans.ledger import (
    FLOW_TOTALS,
    Ledger,
    read_clean_ledger,
    clean_transactions,
    filter_valid_dates,
    with_month,
)
from ledgermill.plans.reports.classes import daily_totals, weekly_counts
from ledgermill.sources.bank import Bank
from ledgermill.sources.versioned import VersionedTable
from ledgermill.workspace import materialize, resolve_output_folder

TOTALS_TABLE = "monthly_totals"
SHARES_TABLE = "monthly_ledger_shares"
WEEKLY_TABLE = "weekly_counts"

_ACCOUNT_MONTH_KEYS = ["account_id", "year_month"]
_FLOW_COLUMNS = dict(zip((DEPOSIT, WITHDRAWAL), FLOW_TOTALS))
_DELTA_COLUMNS = [
    f"{flow}_{part}" for flow in _FLOW_COLUMNS for part in ("rows", "exact", "outsized")
]


def _compute_deltas(transactions: DataFrame, weight: Column) -> DataFrame:
    """Compute each transaction's delta for its account and month, given a ``weight`` of 1, 0 or -1.

    Amounts within the decimal limit are exact, so they can be retracted. Amounts beyond it are only ever added.
    """
    deltas = {}
    for flow in _FLOW_COLUMNS:
        amount = when(weight != 0, amount_if_type(flow) * weight)
        deltas[f"{flow}_rows"] = when(has_type(flow), weight)
        deltas[f"{flow}_exact"] = to_exact_decimal(amount)
        deltas[f"{flow}_outsized"] = when(exceeds_decimal_limit(amount), amount)
    return (
        with_month(transactions)
        .withColumns(deltas)
        .select(*_ACCOUNT_MONTH_KEYS, *_DELTA_COLUMNS)
    )


def _sum_by_account_month(ledger: Ledger, deltas: DataFrame) -> DataFrame:
    """Sum every non-key column per account and month, and add the account's join multiplicity as ``copies``."""
    sums = [
        F.sum(name).alias(name)
        for name in deltas.columns
        if name not in _ACCOUNT_MONTH_KEYS
    ]
    return ledger.with_owners(deltas.groupBy(*_ACCOUNT_MONTH_KEYS).agg(*sums))


def _flow_total(flow: str) -> Column:
    amount = zeroifnull(col(f"{flow}_exact").cast("double")) + zeroifnull(
        f"{flow}_outsized"
    )
    return when(col(f"{flow}_rows") > 0, round_to_cents(amount * col("copies")))


def _finalize_totals(sums: DataFrame) -> DataFrame:
    totals = sums.select(
        *_ACCOUNT_MONTH_KEYS,
        *(_flow_total(flow).alias(name) for flow, name in _FLOW_COLUMNS.items()),
    )
    return totals.dropna("all", subset=FLOW_TOTALS)


def create_monthly_totals(
    totals: VersionedTable, baselines: VersionedTable, ledger: Ledger
) -> None:
    """Write the ledger's monthly totals and the exact baseline sums that later refreshes start from."""
    baselines.write(
        _sum_by_account_month(
            ledger, _compute_deltas(ledger.of_type(*_FLOW_COLUMNS), lit(1))
        )
    )
    totals.write(_finalize_totals(baselines.read()), in_order=True)


def refresh_monthly_totals(
    totals: VersionedTable, baselines: VersionedTable, ledger: Ledger, feed: DataFrame
) -> None:
    """Update the stored monthly totals to match the ledger with the feed applied, in a single commit.

    A correction can move a transaction to another account or month, so a group is recomputed if any delivery
    belongs to it or if it contained a corrected row. The new total is the ledger baseline, minus the corrected
    rows, plus the latest deliveries. Empty groups are deleted. The ledger is scanned once, over the feed's id
    range, and the scan emits only the corrected rows. Only months with a changed total are rewritten.
    """
    deltas = materialize(
        _amount_deltas(ledger, filter_complete_deliveries(feed).drop("source_system"))
    )
    months = totals.partitions_of(deltas)
    affected, unaffected = split_by_keys(
        totals.read(partitions=months), deltas, _ACCOUNT_MONTH_KEYS
    )
    baseline, _ = split_by_keys(
        baselines.read(partitions=months), deltas, _ACCOUNT_MONTH_KEYS
    )
    exact_baseline = baseline.drop(
        "copies", *(f"{flow}_outsized" for flow in _FLOW_COLUMNS)
    )
    recomputed = materialize(
        _sum_by_account_month(ledger, stack([deltas, exact_baseline, affected]))
    )

    has_changed = any_of(
        ~_flow_total(flow).eqNullSafe(col(name)) for flow, name in _FLOW_COLUMNS.items()
    )
    totals.replace(
        totals.partitions_of(recomputed.filter(has_changed)),
        unaffected.unionByName(_finalize_totals(recomputed)),
    )


def _amount_deltas(ledger: Ledger, deliveries: DataFrame) -> DataFrame:
    """Return the deltas (see `_compute_deltas`) from the ledger's exact sums to the full sums with the feed applied.

    Ledger amounts beyond the decimal limit are reread, using a scan that skips files without any.
    """
    transactions = ledger.of_type(*_FLOW_COLUMNS)
    exceeds_limit = exceeds_decimal_limit("amount")
    in_feed = prefilter_by_keys(
        transactions.filter(~exceeds_limit), deliveries, "transaction_id"
    )
    candidates = materialize(in_feed.union(transactions.filter(exceeds_limit)))
    corrected_ids = prefilter_by_keys(
        deliveries, candidates, "transaction_id"
    ).selectExpr("transaction_id", "1 AS corrected")
    flagged = skew_join(candidates, corrected_ids.distinct(), "transaction_id", "left")
    return stack(
        [
            _compute_deltas(
                flagged, exceeds_limit.cast("int") - zeroifnull("corrected")
            ),
            _compute_deltas(get_latest_deliveries(deliveries), lit(1)),
            _compute_deltas(deliveries, lit(0)),
        ]
    )


def monthly_totals_refresh(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the stored monthly totals per account, and return the table.

    The first run creates the table from the ledger alone.
    """
    ledger = read_clean_ledger(spark, data_dir)
    folder = resolve_output_folder(spark, target_dir)
    totals = VersionedTable(spark, f"{folder}/{TOTALS_TABLE}", layout="year_month")
    baselines = VersionedTable(spark, f"{folder}/{SHARES_TABLE}", layout="year_month")
    if not totals.exists():
        create_monthly_totals(totals, baselines, ledger)
    refresh_monthly_totals(totals, baselines, ledger, Bank(spark, data_dir).feed)
    return totals.read()


def _weekly_class_counts(transactions: DataFrame) -> DataFrame:
    return weekly_counts(filter_valid_dates(daily_totals(transactions)))


def backfill_months(
    counts: VersionedTable, transactions: DataFrame, feed: DataFrame
) -> None:
    """Backfill the counts with feed transactions that are missing from the ledger, in a single commit.

    The ledger's contribution to each month is derived from the stored counts, so only its ids are compared.
    Only months whose counts change are rewritten, including any that a correction has moved backfilled
    transactions out of.
    """
    deliveries = filter_valid_dates(filter_complete_deliveries(feed)).drop(
        "source_system", "account_id", "transaction_type", "day"
    )
    existing = filter_valid_dates(
        prefilter_by_keys(transactions, feed, "transaction_id")
    )
    inserts = skew_join(
        get_latest_deliveries(deliveries),
        existing,
        "transaction_id",
        "left_anti",
        hot_left=False,
    )
    added_counts = _weekly_class_counts(inserts).withColumn(
        "added_count", col("number_of_transactions")
    )

    stored = counts.read()
    ledger_counts = stored.withColumns(
        {
            "number_of_transactions": expr("number_of_transactions - added_count"),
            "added_count": lit(0),
        }
    )
    recomputed = materialize(
        stack([ledger_counts, added_counts])
        .groupBy("year_month", "week_number", "classifies")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("number_of_transactions", "added_count")
            )
        )
        .filter("number_of_transactions > 0")
    )
    counts.replace(
        counts.partitions_of(multiset_difference(stored, recomputed)), recomputed
    )


def late_month_backfill(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Add late-arriving transactions to the weekly class counts, partitioned by month, and return the table.

    The first run creates the table from the ledger alone. Only transactions with a valid date are counted, and
    ``added_count`` is the number that came from the feed.
    """
    transactions = clean_transactions(spark, data_dir)
    counts = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, target_dir)}/{WEEKLY_TABLE}",
        layout="year_month",
    )
    if not counts.exists():
        counts.write(
            _weekly_class_counts(transactions).withColumn(
                "added_count", lit(0).cast("bigint")
            )
        )
    backfill_months(counts, transactions, Bank(spark, data_dir).feed)
    return counts.read()
