"""Test each streaming job with out-of-order input, multiple batches and two injected failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aislerank.operators.events import union_logs, drop_outliers
from aislerank.plans.features import ShopDataset
from aislerank.plans.serving import ModelServer
from aislerank.plans.updates import ConversionStore, DailyActivityStore
from aislerank.queries import conversions_sql, serving_sql, streams_sql
from aislerank.sources import filesystem
from aislerank.sources.schemas import SCHEMAS
from aislerank.sources.stored import AppendTable, SnapshotTable
from aislerank.sources.tables import TableFolder
from aislerank.streaming import jobs
from tests import shops
from tests.support import to_arrow_table, assert_same_table, rows, run_sql

STREAMING_TABLES = ("click_log", "purchase_log", "log_lines", "target_users")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a runner that writes three input batches and runs a streaming job after each.

    The runner takes a function that starts the job from the source tables. The second run fails
    just before a write commits and the third just after, so the restart must reprocess the batch
    in the former case and skip it in the latter.
    """
    input_dir = tmp_path / "incoming"
    tables = shops.make_dirty_shop()
    create_marker = filesystem.create_marker

    def fail_before_commit(session, path):
        raise ConnectionError("cluster lost")

    def fail_after_commit(session, path):
        create_marker(session, path)
        raise ConnectionError("cluster lost")

    def write_batch(part):
        for name in STREAMING_TABLES:
            shuffled = random.Random(0).sample(tables[name], len(tables[name]))
            folder = input_dir / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            batch = to_arrow_table(shuffled[part::3], SCHEMAS[name])
            pq.write_table(batch, folder / f"{part}.parquet")

    def run(start_job):
        for part, inject_failure in enumerate(
            [None, fail_before_commit, fail_after_commit]
        ):
            write_batch(part)
            if inject_failure:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(filesystem, "create_marker", inject_failure)
                    start_job(TableFolder(spark, str(input_dir))).awaitTermination()
            start_job(TableFolder(spark, str(input_dir))).awaitTermination()

    return run


def events(source):
    logs = source.stream("click_log"), source.stream("purchase_log")
    return drop_outliers(union_logs(*logs))


def test_conversions(spark, messy, tmp_path, feed):
    store = ConversionStore(spark, str(tmp_path / "store"))
    feed(lambda source: jobs.track_conversions(events(source), store))
    assert_same_table(store.table.read(), run_sql(messy, conversions_sql.CONVERSIONS))


def test_product_scores(spark, messy, tmp_path, feed):
    table = SnapshotTable(spark, str(tmp_path / "store"))
    products = ShopDataset.from_folder(spark, messy).products
    feed(lambda source: jobs.track_product_scores(events(source), products, table))
    assert_same_table(
        table.read(), run_sql(messy, streams_sql.PRODUCT_TOTALS_AND_SCORES)
    )


def test_cohort_activity(spark, messy, tmp_path, feed):
    store = DailyActivityStore(spark, str(tmp_path / "store"))
    members = ShopDataset.from_folder(spark, messy).members
    feed(lambda source: jobs.track_cohort_activity(events(source), members, store))
    assert_same_table(
        store.table.read(), run_sql(messy, streams_sql.DAILY_COHORT_ACTIVITY)
    )


def test_serving(spark, messy, tmp_path, feed):
    sink = AppendTable(spark, str(tmp_path / "store"))
    server = ModelServer.from_tables(TableFolder(spark, messy))
    feed(lambda source: jobs.serve_targets(source.stream("target_users"), server, sink))
    assert_same_table(sink.read(), run_sql(messy, serving_sql.SERVED_TARGETS))
