import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.operators.sampling import sample_rows
from ledgermill.operators.skew import find_hot_keys, skew_join


@pytest.fixture
def many_files(spark, tmp_path):
    """Return a DataFrame over 200 Parquet files sorted by key. A third of them contain only the hot key -1."""
    for file_index in range(200):
        keys = (
            [-1] * 100
            if file_index < 67
            else range(100 * file_index, 100 * file_index + 100)
        )
        pq.write_table(
            pa.table({"key": keys, "file": [file_index] * 100}),
            tmp_path / f"{file_index}.parquet",
        )
    return (
        spark.read.parquet(str(tmp_path))
        .withColumn("twice", with_pushdown_barrier(2 * col("key")))
        .filter("twice <> 1")
    )


def test_files_outside_the_sample_are_never_opened(many_files, tmp_path):
    sampled_files = {
        row.file for row in sample_rows(many_files, 1.0, files=40).collect()
    }
    assert 10 < len(sampled_files) < 80
    for file_index in set(range(200)) - sampled_files:
        # Deliberately corrupted for the test: reading this file would fail.
        (tmp_path / f"{file_index}.parquet").write_text("not Parquet")
    assert sample_rows(many_files, 1.0, files=40).count() == 100 * len(sampled_files)


def test_detects_hot_keys_through_unions_joins_and_aggregates(
    spark, many_files, as_if_large
):
    for df in [
        many_files.select("key"),
        many_files.union(many_files),
        many_files.select("key").union(spark.range(5)),
        many_files.join(many_files.select("file").limit(20_000).distinct(), "file"),
        many_files.join(
            many_files.filter("key % 100 = 99").selectExpr("key AS other", "file"),
            "file",
            "left",
        ),
        skew_join(many_files, spark.range(5).toDF("key"), "key", "left_anti"),
    ]:
        assert len(find_hot_keys(df, ["key"])) == 1
    assert find_hot_keys(many_files.groupBy("key").count(), ["key"]) == {}
    assert find_hot_keys(many_files.select("key").distinct(), ["key"]) == {}
