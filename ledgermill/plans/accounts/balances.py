"""Historical balances, reconstructed backwards from the current balance and the dated deposits and withdrawals.

Accounts with conflicting current balances are excluded. The windows run over one row per account
and day or month, never over raw transactions, so even the busiest account's window partition is bounded
by the number of calendar periods.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    dayofmonth,
    desc,
    every,
    explode,
    isnotnull,
    last_day,
    when,
    zeroifnull,
)

from ledgermill.functions.dates import month_of
from ledgermill.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    signed_amount,
    round_to_cents,
)
from ledgermill.operators.frames import stack
from ledgermill.operators.sizing import choose_partition_count
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import (
    Ledger,
    get_consistent_balances,
    read_clean_ledger,
    filter_valid_dates,
)
from ledgermill.sources.bank import Bank


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's net flow and closing balance for every day with deposits or withdrawals."""
    ledger = read_clean_ledger(spark, data_dir)
    return _daily_balances(_daily_flows(ledger), ledger.accounts).select(
        "account_id",
        col("day").alias("transaction_date"),
        round_to_cents("flow").alias("net_flow"),
        round_to_cents("closing").alias("closing_balance"),
    )


def average_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's opening, closing and average daily balance for every month of the reporting calendar.

    The average covers the closing balances of all days in the month, and is the basis for interest and
    minimum-balance fees. Balances carry through months without flows, including before the first and after
    the last flow. Daily rows aren't needed: a flow on day n is excluded from n - 1 closing balances.
    """
    bank = Bank(spark, data_dir)
    ledger = read_clean_ledger(spark, data_dir)
    periods = bank.periods.filter("period_kind = 'month'")
    month_ends = periods.agg(collect_set(last_day("start_date"))).scalar()
    flows = (
        filter_valid_dates(ledger.of_type(DEPOSIT, WITHDRAWAL))
        .groupBy("account_id", last_day("day").alias("month_end"))
        .agg(
            F.sum(signed_amount()).alias("flow"),
            F.sum(signed_amount() * (dayofmonth("day") - 1)).alias("absent_flow"),
        )
    )
    current_balances = get_consistent_balances(ledger.accounts).withColumn(
        "month_ends", month_ends
    )
    # Account-month rows compress so well that Spark's size-based partitioning would give a task millions of them.
    max_rows = bank.accounts.count() * periods.count() + bank.transactions.count()
    account_months = (
        stack(
            [
                flows,
                current_balances.select(
                    "account_id", "balance", explode("month_ends").alias("month_end")
                ),
            ]
        )
        .repartition(choose_partition_count(spark, max_rows), "account_id")
        .groupBy("account_id", "month_end")
        .agg(
            F.max("balance").alias("balance"),
            *(zeroifnull(F.sum(c)).alias(c) for c in ("flow", "absent_flow"))
        )
    )
    closing = col("closing")
    return _with_closing_balance(account_months, "month_end").select(
        "account_id",
        month_of("month_end").alias("year_month"),
        round_to_cents(closing - col("flow")).alias("opening_balance"),
        round_to_cents(closing).alias("closing_balance"),
        (
            round_to_cents(closing)
            - round_to_cents("absent_flow") / dayofmonth("month_end")
        ).alias("average_balance"),
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's overdraft episodes, with their start date, end date and lowest balance.

    An episode starts on the first day with a negative closing balance and is ``cleared_on`` the next day without one.
    ``overdrawn_from`` is null if the account was overdrawn before its first flow, or has no flows. ``cleared_on`` is
    null if it is still overdrawn. ``overdrawn_days`` is null in both cases.
    """
    ledger = read_clean_ledger(spark, data_dir)
    opening_rows = ledger.accounts.select("account_id").distinct()
    balances = _daily_balances(
        stack([_daily_flows(ledger), opening_rows]), ledger.accounts
    )
    balances = balances.withColumn("closing", round_to_cents("closing"))
    cleared_on = F.min(when(col("closing") >= 0, col("day"))).over(
        _later_periods_window("day")
    )
    overdrawn_from = when(every(isnotnull("day")), F.min("day"))
    return (
        balances.withColumn("cleared_on", cleared_on)
        .filter("closing < 0")
        .groupBy("account_id", "cleared_on")
        .agg(
            overdrawn_from.alias("overdrawn_from"),
            F.min("closing").alias("lowest_balance"),
        )
        .withColumn("overdrawn_days", datediff("cleared_on", "overdrawn_from"))
        .select(
            "account_id",
            "overdrawn_from",
            "cleared_on",
            "overdrawn_days",
            "lowest_balance",
        )
    )


def _daily_flows(ledger: Ledger) -> DataFrame:
    flows = filter_valid_dates(ledger.of_type(DEPOSIT, WITHDRAWAL))
    return flows.groupBy("account_id", "day").agg(F.sum(signed_amount()).alias("flow"))


def _daily_balances(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    return _with_closing_balance(
        skew_join(
            flows, get_consistent_balances(accounts), "account_id", hot_left=False
        ),
        "day",
    )


def _with_closing_balance(flows: DataFrame, period_col: str) -> DataFrame:
    """Add ``closing``, the current ``balance`` minus all later flows, and drop rows with a null balance.

    A null period is treated as earlier than all others.
    """
    closing = col("balance") - zeroifnull(
        F.sum("flow").over(_later_periods_window(period_col))
    )
    return flows.withColumn("closing", closing).filter("balance IS NOT NULL")


def _later_periods_window(period_col: str) -> WindowSpec:
    return (
        Window.partitionBy("account_id")
        .orderBy(desc(period_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
