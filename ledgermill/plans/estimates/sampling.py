"""Reproducible stratified sampling for audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64

from ledgermill.functions.money import amount_class
from ledgermill.plans.ledger import clean_transactions

# Sampling probability for the transactions of each amount class.
SAMPLE_RATES = {"low": 0.005, "medium": 0.02, "high": 0.1}


def audit_sample_per_class(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample each distinct complete transaction at the rate of its amount class.

    Rows are selected by a hash of their values and the seed, so the sample doesn't depend on row order,
    partitioning or retries. Duplicates share a hash, so deduplication runs after sampling, when few rows remain.
    """
    transactions = clean_transactions(spark, data_dir)
    normalized_hash = shiftrightunsigned(
        xxhash64(lit(seed), *transactions.columns), 11
    ) / float(2**53)
    rates = create_map(*(lit(item) for entry in SAMPLE_RATES.items() for item in entry))
    with_rates = transactions.withColumn("classifies", amount_class()).withColumn(
        "sample_rate", rates[col("classifies")]
    )
    return with_rates.filter(normalized_hash < col("sample_rate")).distinct()
