"""Reconstruct internal transfers by matching their outgoing and incoming legs, which share no id.

Matching is FIFO by date and leg id: each outgoing leg matches the first unmatched incoming leg on the same route
(sender, receiver and amount) dated up to three days later. All of a day's legs on a route share the same candidates,
so the algorithm folds over daily counts instead of individual legs, then joins the legs by position. The fold
processes at most one row per route and day, regardless of how many legs the route has.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from ledgermill import schemas
from ledgermill.functions.dates import month_of, parse_date
from ledgermill.functions.money import round_to_cents
from ledgermill.operators.cleaning import drop_incomplete, is_complete
from ledgermill.operators.running import running_totals
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import filter_valid_dates
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import write_table
from ledgermill.workspace import materialize, resolve_output_folder, run_concurrently

TRANSFERS_TABLE = "transfers"
QUARANTINE_TABLE = "transfer_leg_quarantine"
MONTHLY_TABLE = "monthly_transfer_totals"

MAX_DAYS_IN_TRANSIT = 3

_ROUTE_KEYS = ["sender", "receiver", "amount"]
_FLOW_MEASURES = ("sent_count", "received_count", "total_sent", "total_received")


def transfers_between_accounts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Match transfer legs and return monthly net flows per customer and counterparty, in both directions.

    An account's customer is null unless its rows have a single customer id. Also writes the transfers, the monthly
    sent and received totals per account, and a quarantine table of invalid or unmatched legs with a ``reason``.
    """
    bank = Bank(spark, data_dir)
    folder = resolve_output_folder(spark, target_dir)
    reason = (
        when(~is_complete(bank.transfer_legs), "missing_cell")
        .when(parse_date("transaction_date").isNull(), "bad_date")
        .when(~col("direction").isin("out", "in"), "bad_direction")
    )
    matches = materialize(
        pair_legs(filter_valid_dates(bank.transfer_legs.filter(reason.isNull())))
    )
    transfers = matches.dropna(subset=["out_leg", "in_leg"]).select(
        col("out_leg.leg_id").alias("out_leg_id"),
        col("in_leg.leg_id").alias("in_leg_id"),
        *_ROUTE_KEYS,
        "year_month",
    )
    unmatched_legs = matches.filter("out_leg IS NULL OR in_leg IS NULL").selectExpr(
        "coalesce(out_leg, in_leg) AS leg"
    )
    invalid_legs = bank.transfer_legs.withColumn("reason", reason).dropna(
        subset="reason"
    )

    flows = materialize(_flows_between_accounts(transfers))
    tables = {
        TRANSFERS_TABLE: transfers,
        QUARANTINE_TABLE: invalid_legs.unionByName(
            unmatched_legs.selectExpr("leg.*", "'unpaired' AS reason")
        ),
        MONTHLY_TABLE: _sum_monthly_flows(flows, "account_id"),
    }
    run_concurrently(
        spark,
        [partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()],
    )
    totals = _sum_monthly_flows(
        _with_customers(flows, drop_incomplete(bank.accounts)),
        "customer_id",
        "counterparty_customer_id",
    )
    return totals.withColumn(
        "net_flow", round_to_cents(col("total_received") - col("total_sent"))
    )


def pair_legs(legs: DataFrame) -> DataFrame:
    """Return one row per transfer or unmatched leg, with ``out_leg`` and ``in_leg``, one of which may be null.

    ``legs`` must be complete, with a ``day`` column and a direction of ``out`` or ``in``. The route and month
    come from the outgoing leg.
    """
    account = col("account_id")
    counterparty = col("counterparty_account_id")
    is_out = col("direction") == "out"
    parties = {
        "sender": when(is_out, account).otherwise(counterparty),
        "receiver": when(is_out, counterparty).otherwise(account),
    }
    sort_keys = [*_ROUTE_KEYS, "direction", "day", "leg_id"]
    ranked = materialize(
        running_totals(legs.withColumns(parties), sort_keys, place=lit(1))
    )

    leg = struct(*schemas.TRANSFER_LEGS.names)
    match_position = col("place") + col("shift")
    outgoing = skew_join(
        ranked.filter(is_out),
        materialize(_daily_match_offsets(ranked)),
        [*_ROUTE_KEYS, "day"],
    ).select(
        # An unmatched leg keeps its own position, which cannot collide with that of an incoming leg.
        when(match_position < col("until"), match_position)
        .otherwise(col("place"))
        .alias("place"),
        leg.alias("out_leg"),
        *_ROUTE_KEYS,
        month_of("day").alias("year_month"),
    )
    return outgoing.join(
        ranked.filter(~is_out).select("place", leg.alias("in_leg")), "place", "full"
    ).drop("place")


def _daily_match_offsets(ranked: DataFrame) -> DataFrame:
    """Compute the match offset ``shift`` and exclusive upper bound ``until`` per route and day.

    An outgoing leg matches the incoming leg at ``place + shift`` if that position is less than ``until``.
    """
    daily = ranked.groupBy(*_ROUTE_KEYS, "day").agg(
        expr("count_if(direction = 'out') AS outs"),
        expr("min(if(direction = 'out', place, NULL)) AS first_out"),
        expr("min(if(direction = 'in', place, NULL)) AS first_in"),
        expr("max(if(direction = 'in', place, NULL)) AS last_in"),
    )
    transit_window = (
        Window.partitionBy(*_ROUTE_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(0, MAX_DAYS_IN_TRANSIT)
    )
    bounds = {
        "low": F.min("first_in").over(transit_window),
        "high": F.max("last_in").over(transit_window) + 1,
    }
    outgoing_days = daily.withColumns(bounds).filter("outs > 0")
    routes = outgoing_days.groupBy(*_ROUTE_KEYS).agg(
        collect_list(struct("day", "outs", "first_out", *bounds)).alias("days")
    )

    def append_offset(acc: Column, current: Column) -> Column:
        first_unmatched = greatest(
            try_element_at(acc, lit(-1))["until"], current["low"]
        )
        match_count = least(
            current["outs"], greatest(current["high"] - first_unmatched, lit(0))
        )
        shift = first_unmatched - current["first_out"]
        until = first_unmatched + match_count
        return array_append(
            acc,
            struct(
                current["day"].alias("day"), shift.alias("shift"), until.alias("until")
            ),
        )

    empty_offsets = array().cast(
        "array<struct<day: date, shift: bigint, until: bigint>>"
    )
    return routes.select(
        *_ROUTE_KEYS,
        inline(aggregate(sort_array("days"), empty_offsets, append_offset)),
    )


def _flows_between_accounts(transfers: DataFrame) -> DataFrame:
    """Aggregate transfers by month and account pair, emitting one row for the sender and one for the receiver."""
    totals = transfers.groupBy("sender", "receiver", "year_month").agg(
        count("*").alias("number"), F.sum("amount").alias("total")
    )
    unpivot_expr = expr(
        "stack(2, sender, receiver, number, 0L, total, 0D, receiver, sender, 0L, number, 0D, total)"
    )
    return totals.select(
        "year_month",
        unpivot_expr.alias("account_id", "counterparty_account_id", *_FLOW_MEASURES),
    )


def _with_customers(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    customer_id_bounds = accounts.groupBy("account_id").agg(
        F.min("customer_id").alias("owner"), F.max("customer_id").alias("last")
    )
    owners = materialize(customer_id_bounds.filter("owner = last").drop("last"))
    for prefix in ("", "counterparty_"):
        flows = skew_join(
            flows,
            owners.toDF(f"{prefix}account_id", f"{prefix}customer_id"),
            f"{prefix}account_id",
            "left",
        )
    return flows


def _sum_monthly_flows(flows: DataFrame, *group_keys: str) -> DataFrame:
    return flows.groupBy(*group_keys, "year_month").agg(
        *(F.sum(name).alias(name) for name in _FLOW_MEASURES)
    )
