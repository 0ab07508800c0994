"""Streaming account balances, updated from the feed with support for corrections."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgermill.functions.money import (
    signed_amount,
    to_exact_decimal,
    exceeds_decimal_limit,
    round_to_cents,
)
from ledgermill.operators.frames import stack
from ledgermill.operators.pruning import semi_join_by_key
from ledgermill.operators.skew import skew_join
from ledgermill.plans.feed import filter_complete_deliveries, get_latest_deliveries
from ledgermill.plans.ledger import get_consistent_balances, read_clean_ledger
from ledgermill.sources.layouts import hash_partition_expr, range_partition_expr
from ledgermill.sources.versioned import VersionedTable
from ledgermill.streaming.runner import AVAILABLE_NOW, FeedStream, TriggerConfig
from ledgermill.workspace import scratch_tables

BALANCES_TABLE = "live_balances"
BOOKED_TABLE = "booked_postings"
APPLIED_TABLE = "applied_deliveries"

_ID_COLUMN = "transaction_id"


def stream_live_balances(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each account's running balance, starting from the balance that is consistent across its rows.

    The latest delivery of a transaction supersedes any earlier delivery or ledger rows for that transaction.
    Superseded postings are reversed, even if they were booked to another account. Reversals are exact for
    any amount, so the balances don't depend on micro-batch boundaries.
    """
    stream = FeedStream(spark, data_dir, target_dir, pace)
    ledger = read_clean_ledger(spark, data_dir)
    posting_columns = [_ID_COLUMN, "account_id", signed_amount().alias("effect")]
    if not stream.table(BALANCES_TABLE).exists():
        booked = ledger.transactions.select(*posting_columns)
        stream.table(BOOKED_TABLE, range_partition_expr(booked, _ID_COLUMN)).write(
            booked, in_order=True
        )
        opening_terms = _to_exact_terms(
            get_consistent_balances(ledger.accounts).withColumnRenamed(
                "balance", "effect"
            ),
            1,
        )
        stream.table(
            BALANCES_TABLE, hash_partition_expr(ledger.accounts, "account_id")
        ).write(_compute_balances(opening_terms))

    booked = stream.table(BOOKED_TABLE)
    balances = stream.table(BALANCES_TABLE)
    state = _BalanceState(booked, stream.table(APPLIED_TABLE, booked.layout), balances)
    postings = filter_complete_deliveries(stream.deliveries).select(
        "sent_at", "delivery_id", *posting_columns
    )
    stream.run({BALANCES_TABLE: postings.writeStream.foreachBatch(state.post)})
    return balances.read().select("account_id", "live_balance")


@dataclass(frozen=True)
class _BalanceState:
    """State tables for ledger postings, the latest applied delivery per transaction, and account balances.

    A streaming aggregation emits a transaction's latest delivery but not the one it supersedes, so applied
    deliveries are stored in a table for lookup. The first two tables are range-partitioned by transaction
    ID, and a micro-batch reads only the partitions that cover its IDs.
    """

    booked: VersionedTable
    applied: VersionedTable
    balances: VersionedTable

    def post(self, postings: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch.

        Balances are committed first, along with the batch ID. If the job stops between the two commits, the
        replay skips the balances and only upserts the applied deliveries, which is idempotent.
        """
        with scratch_tables(self.balances.spark) as materialize:
            incoming = materialize(get_latest_deliveries(postings))
            partitions = self.booked.partitions_of(incoming)
            if self.applied.exists():
                previous = materialize(
                    semi_join_by_key(
                        self.applied.read(partitions=partitions), incoming, _ID_COLUMN
                    )
                )
                first_seen = materialize(
                    skew_join(
                        incoming, previous, _ID_COLUMN, "left_anti", hot_left=False
                    )
                )
                latest = get_latest_deliveries(stack([previous, incoming]))
            else:
                previous, first_seen, latest = incoming.limit(0), incoming, incoming
            if not self.balances.has_reached(batch_id):
                to_reverse = stack(
                    [
                        previous,
                        semi_join_by_key(
                            self.booked.read(partitions=partitions),
                            first_seen,
                            _ID_COLUMN,
                        ),
                    ]
                )
                deltas = _sum_terms(
                    stack([_to_exact_terms(latest, 1), _to_exact_terms(to_reverse, -1)])
                )
                self._move_balances(
                    materialize(deltas.filter("exact <> 0 OR outsized IS NOT NULL")),
                    batch_id,
                )
            self.applied.upsert(latest, [_ID_COLUMN])

    def _move_balances(self, deltas: DataFrame, batch_id: int) -> None:
        existing = semi_join_by_key(
            self.balances.read(partitions=self.balances.partitions_of(deltas)),
            deltas,
            "account_id",
        )
        matched_deltas = skew_join(
            deltas, existing, "account_id", "left_semi", hot_left=False
        )
        updated = _compute_balances(
            stack([existing.select("account_id", inline("terms")), matched_deltas])
        )
        self.balances.upsert(updated, ["account_id"], progress=batch_id)


def _to_exact_terms(postings: DataFrame, multiplier: int) -> DataFrame:
    """Convert postings to terms that sum losslessly: an ``exact`` decimal, or an ``outsized`` value and its count, ``times``."""
    return postings.select(
        "account_id",
        when(exceeds_decimal_limit("effect"), col("effect")).alias("outsized"),
        to_exact_decimal(col("effect") * multiplier).alias("exact"),
        lit(multiplier).alias("times"),
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    sums = terms.groupBy("account_id", "outsized").agg(
        F.sum("exact").cast("decimal(38, 12)").alias("exact"),
        F.sum("times").alias("times"),
    )
    return sums.filter("outsized IS NULL OR times <> 0")


def _compute_balances(terms: DataFrame) -> DataFrame:
    """Compute each account's balance and ``terms``: one decimal term, plus one per ``outsized`` value with a nonzero count."""
    # Add a zero term so an account isn't dropped when its only term is an outsized value that cancels out.
    with_zero = stack(
        [terms, terms.filter("outsized IS NOT NULL").select("account_id")]
    )
    total = zeroifnull(F.sum("exact").cast("double")) + zeroifnull(
        F.sum(col("outsized") * col("times"))
    )
    term_list = collect_list(struct("outsized", "exact", "times"))
    return (
        _sum_terms(with_zero)
        .groupBy("account_id")
        .agg(round_to_cents(total).alias("live_balance"), term_list.alias("terms"))
    )
