"""Detect pass-through activity: deposits followed shortly by a matching withdrawal."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.types import StructType

from ledgermill.functions.dates import hour_start
from ledgermill.functions.money import DEPOSIT, WITHDRAWAL, has_type
from ledgermill.operators.pruning import split_by_keys
from ledgermill.operators.skew import skew_join
from ledgermill.plans.feed import filter_complete_deliveries
from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.formats import read_if_present, replace_partitions, write_table
from ledgermill.streaming.runner import AVAILABLE_NOW, FeedStream, TriggerConfig
from ledgermill.workspace import scratch_tables

PAIRS_TABLE = "pass_through_pairs"
MOVES_TABLE = "pass_through_moves"

_PAIR_SCHEMA = "deposit_delivery_id bigint, withdrawal_delivery_id bigint, account_id string, amount double"


def stream_pass_through_pairs(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append a row for each deposit and withdrawal of the same amount from that account within the next hour.

    The two may arrive in either order. A stream-stream join would permanently pin each key to one state partition,
    so earlier deliveries are stored in a table partitioned by day instead. Each micro-batch is joined to the relevant
    partitions, and keys that are hot in that join are split. The join key includes the hour bucket, so a hot
    account's recurring amounts are compared only within the same or adjacent hours.
    """
    stream = FeedStream(spark, data_dir, target_dir, pace)
    positive_deliveries = filter_complete_deliveries(stream.deliveries).filter(
        has_type(DEPOSIT, WITHDRAWAL) & (col("amount") > 0)
    )
    moves = positive_deliveries.select(
        "delivery_id", "sent_at", "account_id", "amount", "transaction_type"
    )
    pair_batch = partial(
        _pair_batch, stream.path(MOVES_TABLE), stream.path(PAIRS_TABLE)
    )
    stream.run({PAIRS_TABLE: moves.writeStream.foreachBatch(pair_batch)})
    return read_if_present(
        spark, stream.path(PAIRS_TABLE), StructType.fromDDL(_PAIR_SCHEMA)
    )


def _pair_batch(
    moves_path: str, pairs_path: str, moves: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch's pairs and deliveries. Each batch overwrites its own partitions, so replays are idempotent."""
    with scratch_tables(moves.sparkSession) as materialize:
        incoming = materialize(moves)
        prior = materialize(_read_prior_candidates(moves_path, incoming, batch_id))
        write_table(
            _join_deposits_to_withdrawals(incoming, incoming.union(prior)).union(
                _join_deposits_to_withdrawals(prior, incoming)
            ),
            f"{pairs_path}/batch_id={batch_id}",
        )
        with_partition_columns = incoming.withColumns(
            {"day": col("sent_at").cast("date"), "batch_id": lit(batch_id)}
        )
        replace_partitions(with_partition_columns, moves_path, "day", "batch_id")


def _read_prior_candidates(
    moves_path: str, incoming: DataFrame, batch_id: int
) -> DataFrame:
    """Read candidate matches from earlier micro-batches, listing only the partitions for the same and adjacent days."""
    spark = incoming.sparkSession
    days = [
        row[0]
        for row in incoming.select(col("sent_at").cast("date")).distinct().collect()
    ]
    candidate_paths = {
        f"{moves_path}/day={day + timedelta(days=offset)}"
        for day in days
        for offset in (-1, 0, 1)
    }
    existing_paths = list(filter(FileSystem(spark, moves_path).exists, candidate_paths))
    if not existing_paths:
        return incoming.limit(0)
    prior = (
        spark.read.option("basePath", moves_path)
        .parquet(*existing_paths)
        .filter(col("batch_id") < batch_id)
    )
    return split_by_keys(
        prior.select(*incoming.columns), incoming, ["account_id", "amount"]
    )[0]


def _join_deposits_to_withdrawals(
    deposit_source: DataFrame, withdrawal_source: DataFrame
) -> DataFrame:
    """Range-join deposits to matching withdrawals, exploding each deposit into its own hour bucket and the next."""
    hour = hour_start("sent_at")
    deposits = deposit_source.filter(has_type(DEPOSIT)).select(
        "account_id",
        "amount",
        explode(array(hour, hour + expr("INTERVAL 1 HOUR"))).alias("hour"),
        col("delivery_id").alias("deposit_delivery_id"),
        col("sent_at").alias("deposited_at"),
    )
    withdrawals = withdrawal_source.filter(has_type(WITHDRAWAL)).withColumn(
        "hour", hour
    )
    joined = skew_join(
        deposits, withdrawals, ["account_id", "amount", "hour"], hot_right=True
    )
    pairs = joined.filter(
        "sent_at BETWEEN deposited_at AND deposited_at + INTERVAL 1 HOUR"
    )
    return pairs.selectExpr(
        "deposit_delivery_id",
        "delivery_id AS withdrawal_delivery_id",
        "account_id",
        "amount",
    )
