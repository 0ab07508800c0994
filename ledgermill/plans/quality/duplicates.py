"""Detect duplicate records that inflate or split report totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    trim,
)

from ledgermill.functions.dates import parse_date
from ledgermill.operators.cleaning import drop_incomplete, missing_to_null
from ledgermill.operators.frames import stack
from ledgermill.operators.near_match import find_one_edit_pairs
from ledgermill.operators.pruning import filter_candidate_groups
from ledgermill.operators.skew import skew_join
from ledgermill.plans.ledger import clean_transactions, read_raw_ledger
from ledgermill.sources.bank import Bank
from ledgermill.workspace import materialize


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated value of ``key`` with its total and distinct row counts."""
    candidates = filter_candidate_groups(
        drop_incomplete(df, [key]), [key], count("*") > 1
    )
    variants = missing_to_null(candidates).groupBy(*df.columns).count()
    grouped = variants.groupBy(col(key).cast("string").alias("key_value"))
    return grouped.agg(
        F.sum("count").alias("row_count"), count("*").alias("variant_count")
    ).filter("row_count > 1")


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each dataset. A ``variant_count`` above 1 means conflicting records."""
    return stack(
        find_duplicate_keys(df, df.columns[0]).select(lit(name).alias("dataset"), "*")
        for name, df in read_raw_ledger(spark, data_dir)._asdict().items()
    )


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with the same account, date, amount and type posted under multiple ids.

    These inflate the totals. Exact duplicate rows, which `key_uniqueness_audit` detects, count as one id.
    """
    posting_keys = ["account_id", "transaction_date", "amount", "transaction_type"]
    first_id = F.min("transaction_id")
    last_id = F.max("transaction_id")
    candidates = filter_candidate_groups(
        clean_transactions(spark, data_dir), posting_keys, first_id < last_id
    )
    id_counts = candidates.groupBy(*posting_keys).agg(
        count_distinct("transaction_id").alias("id_count"),
        first_id.alias("first_id"),
        last_id.alias("last_id"),
    )
    return id_counts.filter("id_count > 1")


def probable_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer ids with the same join date and names within an edit distance of 1.

    Names are lowercased and their spaces normalized before matching. There is no all-pairs comparison within
    a join date, so skewed dates, such as one assigned to millions of customers by a migration, cost nothing extra.
    """
    normalized_name = trim(regexp_replace(lower("customer_name"), " +", " "))
    customers = (
        drop_incomplete(Bank(spark, data_dir).customers)
        .select(
            "customer_id",
            parse_date("join_date").alias("day"),
            normalized_name.alias("name"),
        )
        .filter("day IS NOT NULL")
        .distinct()
    )
    customers = materialize(customers)
    duplicate_names = customers.groupBy("day", "name").count().filter("count > 1")
    matching_names = materialize(
        stack(
            [
                duplicate_names.selectExpr(
                    "day", "name AS first_text", "name AS second_text", "0 AS distance"
                ),
                find_one_edit_pairs(customers, "day", "name").withColumn(
                    "distance", lit(1)
                ),
            ]
        )
    )
    left = customers.selectExpr("customer_id AS one", "day", "name AS first_text")
    right = customers.selectExpr("customer_id AS other", "day", "name AS second_text")
    pairs = skew_join(left, matching_names, ["day", "first_text"])
    pairs = skew_join(pairs, right, ["day", "second_text"], hot_right=True).filter(
        "one <> other"
    )
    return pairs.groupBy(
        least("one", "other").alias("first_customer_id"),
        greatest("one", "other").alias("second_customer_id"),
    ).agg(F.min("distance").alias("name_distance"))
