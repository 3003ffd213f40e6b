"""Streaming jobs. Each function starts a job and returns its running query.

Without an `interval`, a job processes the available data and stops; with one, such as
'5 minutes', it keeps running. Each micro-batch is committed under its batch id and the checkpoint
is kept in the same store, which gives exactly-once output across restarts.

No job uses a watermark: late events are always attributed to their event date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aislerank.execution import MeasuredFrame, checkpoint, configured
from aislerank.operators.cohorts import daily_activity
from aislerank.operators.popularity import Popularity, product_activity
from aislerank.operators.prices import price_scores
from aislerank.plans.ingest import LogStore
from aislerank.plans.serving import ModelServer
from aislerank.plans.updates import ConversionStore, DailyActivityStore
from aislerank.sources.stored import AppendTable, SnapshotTable


def load_log_files(
    lines_df: DataFrame, store: LogStore, interval: str | None = None
) -> StreamingQuery:
    """Ingest raw log lines. Redeliveries are deduplicated by the store, not in streaming state."""
    return _start(lines_df, store.load, store.path, interval)


def track_conversions(
    events_df: DataFrame, store: ConversionStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain conversions from a stream of valid events, updating or retracting rows as needed."""
    return _start(events_df, store.merge, store.path, interval)


def track_product_scores(
    events_df: DataFrame,
    products_df: DataFrame,
    sink: SnapshotTable,
    interval: str | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Maintain product scores from a stream of valid events.

    Streaming state holds one row of totals per product, so size `state_partitions` for the catalogue
    rather than the event volume; it is fixed on the first run. A single purchase shifts the mean and
    standard deviation behind every z-score, so each batch rescores all products from those totals.
    """
    price_scores_df = price_scores(products_df)

    def write_scores(activity_df: DataFrame, batch_id: int) -> None:
        sink.write(
            Popularity(activity_df)
            .product_scores(price_scores_df)
            .drop("relative_price"),
            batch_id,
        )

    with configured(
        events_df.sparkSession, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        return _start(
            product_activity(events_df), write_scores, sink.path, interval, "complete"
        )


def track_cohort_activity(
    events_df: DataFrame,
    members: MeasuredFrame,
    store: DailyActivityStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily totals per cohort from a stream of valid events.

    Uses a stream-static join with `members`, followed by a stateful aggregation with one row per
    cohort and day. Only the totals updated by a batch are upserted into the store.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances if the batch is materialised, even when already committed.
        store.table.merge(checkpoint(updates_df), batch_id)

    return _start(
        daily_activity(events_df, members), upsert_batch, store.path, interval, "update"
    )


def serve_targets(
    targets_df: DataFrame,
    server: ModelServer,
    sink: AppendTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a model tier and a recommendation list for each incoming target row."""
    server.prepare_lookups()

    def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(server.serve(batch_df), batch_id)

    return _start(targets_df, serve_batch, sink.path, interval)


def _start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{path}/_stream")
        .trigger(**trigger)
        .start()
    )
