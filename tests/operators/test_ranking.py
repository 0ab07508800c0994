import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from ledgermill.models.anomalies import unusual_transaction_scores
from ledgermill.operators import sizing
from ledgermill.operators.frames import literal_table
from ledgermill.operators.ranking import rank_descending
from tests.support import assert_rows, get_query_plan

FLOAT_EDGE_CASES = [
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    5e-324,
    -5e-324,
    1.0,
    math.nextafter(1.0, 2),
    math.nextafter(1.0, 0),
]


@pytest.mark.parametrize(
    "values",
    [[], [3.0], FLOAT_EDGE_CASES * 60 + [i % 701 / 7 - 20 for i in range(2000)]],
)
def test_rank_matches_pandas_min_rank(spark, values):
    df = literal_table(spark, enumerate(values), "id long, value double")
    expected = (
        pd.Series(values, dtype=float).rank(method="min", ascending=False).astype(int)
    )
    assert_rows(
        rank_descending(df, col("value"), "rank").drop("value"), enumerate(expected)
    )


def test_ties_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    ranked_df = rank_descending(
        spark.range(10_000), expr("double(if(id < 1000, id, 499.5))"), "rank"
    )
    assert_rows(ranked_df.filter("id >= 1000").groupBy("rank").count(), [(501, 9000)])
    partition_ids = (
        ranked_df.withColumn("task", spark_partition_id()).toArrow().to_pandas().task
    )
    assert partition_ids.value_counts().max() <= 1000


def test_ranking_scored_transactions_uses_one_shuffle(spark, odd_bank, as_if_large):
    assert (
        get_query_plan(unusual_transaction_scores(spark, odd_bank)).count(") Exchange")
        == 1
    )
