"""Queries that run each streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerank.execution import new_scratch_path
from aislerank.operators.events import union_logs, drop_outliers
from aislerank.plans.features import ShopDataset
from aislerank.plans.ingest import LogStore
from aislerank.plans.serving import ModelServer
from aislerank.plans.updates import ConversionStore, DailyActivityStore
from aislerank.sources.schemas import CLICK_LOG, PRODUCTS, PURCHASE_LOG, TARGET_USERS
from aislerank.sources.stored import AppendTable, SnapshotTable
from aislerank.sources.tables import TableFolder
from aislerank.streaming import jobs


def _read_event_stream(tables: TableFolder) -> DataFrame:
    return drop_outliers(
        union_logs(tables.stream(CLICK_LOG), tables.stream(PURCHASE_LOG))
    )


def stream_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of skipped, invalid, valid and non-outlier lines for each ingested file."""
    store = LogStore(spark, new_scratch_path(spark, "logs"))
    jobs.load_log_files(
        TableFolder(spark, data_dir).stream("log_lines"), store
    ).awaitTermination()
    return store.accounts()


def stream_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's running totals and current score."""
    tables = TableFolder(spark, data_dir)
    scores = SnapshotTable(spark, new_scratch_path(spark, "scores"))
    jobs.track_product_scores(
        _read_event_stream(tables), tables[PRODUCTS], scores
    ).awaitTermination()
    return scores.read()


def stream_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversions after processing all events, regardless of arrival order."""
    store = ConversionStore(spark, new_scratch_path(spark, "conversions"))
    jobs.track_conversions(
        _read_event_stream(TableFolder(spark, data_dir)), store
    ).awaitTermination()
    return store.table.read()


def stream_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily click and purchase totals for each cohort."""
    tables = TableFolder(spark, data_dir)
    store = DailyActivityStore(spark, new_scratch_path(spark, "activity"))
    members = ShopDataset(tables).members
    jobs.track_cohort_activity(
        _read_event_stream(tables), members, store
    ).awaitTermination()
    return store.table.read()


def stream_serve_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier and recommendations served to each streamed target by the saved models."""
    tables = TableFolder(spark, data_dir)
    sink = AppendTable(spark, new_scratch_path(spark, "answers"))
    server = ModelServer.from_tables(tables)
    jobs.serve_targets(tables.stream(TARGET_USERS), server, sink).awaitTermination()
    return sink.read()
