"""Reports by amount class. They cover all complete transactions, whether or not the account is known."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
    weekofyear,
    year,
    zeroifnull,
)

from ledgermill.functions.dates import (
    calendar_week,
    iso_year,
    month_of,
    parse_month,
    week_number,
    week_start,
)
from ledgermill.functions.money import (
    AMOUNT_CLASSES,
    DEFAULT_THRESHOLDS,
    ClassThresholds,
    amount_class,
)
from ledgermill.plans.ledger import (
    clean_transactions,
    convert_dates,
    filter_valid_dates,
    logged_cleaning,
    with_month,
)
from ledgermill.sources.bank import Bank
from ledgermill.sources.formats import publish
from ledgermill.workspace import resolve_output_folder

# Downstream consumers depend on these table names.
CLASSIFIED_TABLE = "enrichedClassifiedTransaction"
WEEKLY_TABLE = "enrichedTransactionCountPerWeek"


def classify(
    transactions: DataFrame, thresholds: ClassThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Convert ``transaction_date`` to a timestamp, and add ``year_month`` and the amount class ``classifies``."""
    derived_columns = {
        "year_month": parse_month("transaction_date"),
        "classifies": amount_class(thresholds),
    }
    return convert_dates(transactions.withColumns(derived_columns))


def daily_totals(
    transactions: DataFrame, thresholds: ClassThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the transaction count and total amount per class and unparsed ``transaction_date``.

    Dates have low cardinality, so partial aggregation reduces each task's output to a few thousand rows.
    Date parsing and calendar arithmetic then run once per date instead of once per transaction.
    """
    return transactions.groupBy(
        "transaction_date", amount_class(thresholds).alias("classifies")
    ).agg(
        count("*").alias("number_of_transactions"),
        F.sum("amount").alias("amount_total"),
    )


def report_week() -> list[Column]:
    """Return the ``year_month`` and ``week_number`` columns for a parsed ``transaction_date``."""
    day = col("transaction_date").cast("date")
    return [month_of(day).alias("year_month"), week_number(day).alias("week_number")]


def count_per_class(daily: DataFrame, *periods: Column | str) -> DataFrame:
    """Roll up the counts from `daily_totals` by class and the given period columns."""
    total = F.sum("number_of_transactions").alias("number_of_transactions")
    return daily.groupBy(*periods, "classifies").agg(total)


def weekly_counts(daily: DataFrame) -> DataFrame:
    """Roll up `daily_totals` by month, `week_number` and class. Malformed dates give a null month and week."""
    return count_per_class(convert_dates(daily), *report_week())


def largest_amounts(
    transactions: DataFrame, thresholds: ClassThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the ``max_trans_amount`` of each class present in the data."""
    grouped = transactions.groupBy(amount_class(thresholds).alias("classifies"))
    return grouped.agg(F.max("amount").alias("max_trans_amount"))


def classified_transactions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write every complete transaction with its month and amount class, and return the table."""
    with logged_cleaning(transactions=Bank(spark, data_dir).transactions) as (
        transactions,
    ):
        return publish(
            classify(transactions),
            f"{resolve_output_folder(spark, target_dir)}/{CLASSIFIED_TABLE}",
        )


def weekly_class_counts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the number of transactions per class and week of the month, and return the table."""
    with logged_cleaning(transactions=Bank(spark, data_dir).transactions) as (
        transactions,
    ):
        return publish(
            weekly_counts(daily_totals(transactions)),
            f"{resolve_output_folder(spark, target_dir)}/{WEEKLY_TABLE}",
        )


def max_amount_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum amount in each class."""
    return largest_amounts(clean_transactions(spark, data_dir))


def largest_transactions_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions with the maximum amount in their class, including ties.

    Ranking within a class would sort a third of the ledger in one task. Instead, the three maxima are
    broadcast joined to a second scan, which avoids shuffling transactions. Each amount belongs to only
    one class, so it is sufficient as the join key.
    """
    transactions = clean_transactions(spark, data_dir)
    maxima = largest_amounts(transactions).withColumnRenamed(
        "max_trans_amount", "amount"
    )
    return convert_dates(
        transactions.join(broadcast(maxima), "amount").select(
            "classifies", *transactions.columns
        )
    )


def class_counts_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw transactions per class and month. Rows with a missing amount get the class ``None``."""
    return count_per_class(
        with_month(daily_totals(Bank(spark, data_dir).transactions)), "year_month"
    )


def calendar_week_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per class and week of the month, numbered 1 to 6 even at year boundaries."""
    daily = _dated_daily_totals(spark, data_dir)
    return count_per_class(
        daily,
        month_of("day").alias("year_month"),
        calendar_week("day").alias("week_of_month"),
    )


def iso_week_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per class and ISO week (Monday to Sunday), alongside the previous week's count."""
    weekly = count_per_class(
        _dated_daily_totals(spark, data_dir), week_start("day").alias("week_start")
    )
    # Each class has one row per week, so the window partitions stay small.
    previous_week_window = (
        Window.partitionBy("classifies")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly.select(
        "week_start",
        iso_year("week_start").alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        "classifies",
        "number_of_transactions",
        zeroifnull(F.sum("number_of_transactions").over(previous_week_window)).alias(
            "previous_week_count"
        ),
    )


def period_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per class and reporting period.

    Periods may overlap or be open-ended, and empty ones get zeros. They are joined to daily totals rather
    than transactions, and closed periods are binned by the years they span. This turns the range join
    into an equi-join between two tables whose sizes don't grow with transaction volume.
    """
    # Assign each day to the bin for its year and to bin 0, which is the join key for open-ended periods.
    daily = (
        _dated_daily_totals(spark, data_dir)
        .withColumnRenamed("classifies", "day_class")
        .withColumn("filed_under", explode(array(year("day"), lit(0))))
    )
    years = coalesce(sequence(year("start_date"), year("end_date")), lit([0]))
    periods = (
        Bank(spark, data_dir)
        .periods.withColumn("year", explode(years))
        .withColumn("classifies", explode(lit(list(AMOUNT_CLASSES))))
    )
    join_condition = expr(
        "classifies = day_class AND year = filed_under AND day BETWEEN start_date AND nvl(end_date, day)"
    )
    return (
        periods.join(daily, join_condition, "left")
        .groupBy("period_id", "period_kind", "classifies")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("number_of_transactions", "amount_total")
            )
        )
    )


def _dated_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_dates(daily_totals(clean_transactions(spark, data_dir)))
