from itertools import accumulate

from pyspark.sql.functions import col, desc, lit

from ledgermill.operators.running import running_totals
from tests.support import assert_rows


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    df = spark.range(500).selectExpr("id", "id % 3 AS kind")
    totals_df = running_totals(df, [desc("kind"), "id"], place=lit(1), total=col("id"))
    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    assert_rows(
        totals_df.drop("kind"), zip(sorted_ids, range(1, 501), accumulate(sorted_ids))
    )
    assert running_totals(df.limit(0), ["id"], place=lit(1)).collect() == []
