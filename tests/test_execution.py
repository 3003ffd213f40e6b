"""Tests for the physical plan properties needed to scale to large inputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from aislerank.execution import (
    BLOCK_BYTES_KEY,
    ScratchTable,
    get_block_bytes,
    configured,
    run_in_parallel,
    bind_to_session,
    materialize,
    get_shared_dir,
    clone_session,
)
from aislerank.operators.cohorts import cohort_events
from aislerank.operators.routing import cold_targets
from aislerank.operators.skew import sum_within_partitions
from aislerank.queries import (
    conversions,
    monitoring,
    products,
    ratings,
    serving,
    training,
)
from aislerank.sources import filesystem
from tests.support import NO_BROADCAST_CONF, rows

NO_BROADCAST_NO_AQE_CONF = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def executed_plan(capsys):
    def explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        products.best_scored_unseen,
        ratings.unseen_candidates,
        serving.top_k_unseen,
        monitoring.predict_all,
        training.split_subjects,
    ],
)
def test_large_input_plans_avoid_cross_joins_broadcasts_and_single_partitions(
    spark, messy, executed_plan, query
):
    with configured(spark, NO_BROADCAST_CONF):
        plan = executed_plan(query(spark, messy))
    for node in (
        "Cartesian",
        "NestedLoop",
        "Broadcast",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert node not in plan


def test_attribution_pushes_down_filters_and_avoids_joins(spark, messy, executed_plan):
    plan = executed_plan(conversions.collapse_conversions(spark, messy))
    assert "LessThan(measure,100)" in plan and "LessThan(measure,10)" in plan
    assert "Join" not in plan


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_skewed_user_is_split_across_partitions(spark):
    events = spark.range(60_000, numPartitions=8).selectExpr(
        "'click' AS log_kind",
        "id AS seq",
        "if(id % 3 = 0, 0, id % 1000) AS user_id",
        "id AS product_id",
        "hash(id) AS measure",
        "date'2023-03-01' AS dt",
    )
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        users = spark.range(1000).selectExpr(
            "id AS user_id", "'0_0' AS cohort", "1L AS copies"
        )
        counts = count_rows_per_partition(cohort_events(events, materialize(users)))
    assert sum(counts) == 60_000 and max(counts) < 15_000


def test_partition_size_stays_bounded_as_event_count_grows(spark):
    def get_max_partition_rows(num_events):
        events = spark.range(num_events, numPartitions=8).selectExpr(
            "'click' AS log_kind",
            "id AS seq",
            "id % 10000 AS user_id",
            "id AS product_id",
            "1L AS measure",
            "date'2023-03-01' AS dt",
        )
        counts = count_rows_per_partition(cohort_events(events, members))
        assert sum(counts) == num_events
        return max(counts)

    users = spark.range(10_000).selectExpr(
        "id AS user_id", "'0_0' AS cohort", "1L AS copies"
    )
    with configured(spark, NO_BROADCAST_CONF | {BLOCK_BYTES_KEY: 1 << 20}):
        members = materialize(users)
        assert get_max_partition_rows(200_000) < 1.5 * get_max_partition_rows(50_000)


def test_null_target_ids_are_spread_across_partitions(spark):
    targets = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS user_id"
    )
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        warm_users = materialize(spark.range(3000).toDF("user_id"))
        counts = count_rows_per_partition(cold_targets(targets, warm_users))
    assert sum(counts) == 58_000 and max(counts) < 15_000


def test_materialized_size_reflects_bytes_not_row_count(spark):
    columns = "repeat('x', 5000) AS text", "sequence(1L, 1000) AS numbers"
    wide_table = materialize(spark.range(2).selectExpr(*columns))
    assert wide_table.rows == 2 and wide_table.size >= 2 * (5000 + 8000)
    assert materialize(spark.range(0)).size == 0


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_sc, conf={}))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    with configured(spark, {BLOCK_BYTES_KEY: 77}):
        cloned_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    rebound_df = bind_to_session(cloned_session, spark.range(2))
    assert (
        rows(rebound_df) == [(0,), (1,)] and rebound_df.sparkSession is cloned_session
    )
    assert (
        get_block_bytes(cloned_session),
        spark.conf.get("spark.sql.adaptive.enabled"),
    ) == (77, "true")


def test_freeing_scratch_table_deletes_only_its_own_files(spark):
    freed_table = ScratchTable(spark.range(1))
    retained_table = ScratchTable(spark.range(1))
    files = freed_table.frame.inputFiles()
    freed_table.free()
    assert not any(filesystem.exists(spark, file) for file in files) and rows(
        retained_table.frame
    ) == [(0,)]


def test_sum_within_partitions_reduces_hot_key_to_one_row_per_partition(spark):
    events = spark.range(0, 90_000, 1, 3).selectExpr("0L AS user_id", "2L AS measure")
    assert rows(sum_within_partitions(events, ["user_id"])) == [(0, 60_000)] * 3


def test_sum_within_partitions_bounds_buffer_size_for_large_partition(spark):
    events = spark.range(0, 700_000, 1, 1).selectExpr("0L AS user_id", "1L AS measure")
    batch_sizes = [
        count for _, count in rows(sum_within_partitions(events, ["user_id"]))
    ]
    assert sum(batch_sizes) == 700_000 and 16 * max(batch_sizes) < 3 << 20
