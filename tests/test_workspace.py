from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from ledgermill.workspace import (
    ARROW_BATCH_BYTES,
    materialize,
    materialize_step,
    materialize_with_row_id,
    create_isolated_session,
    run_concurrently,
    scratch_tables,
    shared_root,
)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(3)))
    assert files
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_isolated_session_inherits_config_without_modifying_parent(spark, as_if_large):
    isolated_session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "3"}
    )
    assert isolated_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (isolated_session, spark)
    ] == ["3", "8"]


def test_materialize_step_drops_global_temp_view(spark):
    assert (
        materialize_step(
            spark.range(9).selectExpr("id % 2 AS parity").distinct()
        ).count()
        == 2
    )
    assert spark.sql("SHOW VIEWS IN global_temp").isEmpty()


def test_arrow_batch_size_is_limited_for_large_rows(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    text_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_stats = materialize_with_row_id(
        text_df.mapInArrow(get_batch_sizes, "rows long, size long"), "number"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 200
    assert max(batch.size for batch in batch_stats) < 1.1 * ARROW_BATCH_BYTES
    assert len({batch.number for batch in batch_stats}) == len(batch_stats)


def test_scratch_tables_cleans_up_only_its_own_tables(spark):
    unrelated_df = materialize(spark.range(3))
    with scratch_tables(spark) as materialize_scratch:
        scratch_df = materialize_scratch(spark.range(3))
        assert scratch_df.count() == 3
    assert not any(file.exists() for file in get_input_files(scratch_df))
    assert unrelated_df.count() == 3


def test_run_concurrently_preserves_result_order_and_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        actions = [
            spark.range(5).count,
            lambda: sc.getLocalProperty("spark.scheduler.pool"),
        ]
        assert run_concurrently(spark, actions) == [5, "reports"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
