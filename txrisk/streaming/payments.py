"""Streaming payment detectors. Each registers its queries on a job and accepts raw payments, including duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_millis

from txrisk.functions.clock import MINUTE, SECOND, floor_to_period
from txrisk.operators.records import union_all
from txrisk.payments import model_alerts, reports, travel, velocity
from txrisk.payments.columns import PAYMENT_ID
from txrisk.payments.enrichment import CARD_WINDOW
from txrisk.payments.model_alerts import PREDICTION_DEDUP_KEY, MAX_PREDICTION_DELAY
from txrisk.sources.tables import deduplicate_payments
from txrisk.storage.scratch import materialize
from txrisk.storage.table import WriteId, Table, partition_by_id_range
from txrisk.streaming.history import KeyedHistory, RecomputeScope
from txrisk.streaming.job import StreamJob
from txrisk.streaming.windows import (
    WATERMARK_DELAY,
    WindowPublisher,
    WindowAggregation,
    maintain_window_table,
)

# Allowed lateness after a one-minute window ends, after which its volume is final.
MINUTE_GRACE_PERIOD = 5 * SECOND


def create_user_history(
    job: StreamJob, lookback_ms: int, with_last: bool = False, depth: int = 1
) -> KeyedHistory:
    """Create a per-user payment history backed by the job's state tables."""
    last_payments_table = job.state("last_payments") if with_last else None
    return KeyedHistory(
        job.state("payments"),
        "user_id",
        "created_at",
        [PAYMENT_ID],
        lookback_ms,
        last_payments_table,
        depth,
    )


def create_payment_windows(
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int = 0,
) -> WindowAggregation:
    """Create a window aggregation over payment event time."""
    return WindowAggregation(
        aggregate, keys, "created_at", [PAYMENT_ID], size_ms, slide_ms
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so a micro-batch can hold rows from each. Split it with :func:`demultiplex_batch`."""
    return union_all(
        df.select(struct(*df.columns).alias(name)) for name, df in streams.items()
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract the rows of ``stream_name`` from a micro-batch produced by :func:`multiplex_streams`."""
    return batch_df.filter(col(stream_name).isNotNull()).select(f"{stream_name}.*")


class PredictionStore:
    """Stores predictions partitioned by payment ID, since the payment may arrive or be recomputed at any time."""

    def __init__(self, job: StreamJob):
        self._table = job.state("predictions")

    def including(self, predictions_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        """Union ``predictions_df`` with the stored predictions for ``payments_df``."""
        return (
            predictions_df.unionByName(self._table.having(payments_df, [PAYMENT_ID]))
            if self._table.exists()
            else predictions_df
        )

    def remember(self, predictions_df: DataFrame, write_id: WriteId) -> None:
        """Append ``predictions_df`` to the store."""
        self._table.append(
            predictions_df, write_id, by=partition_by_id_range(PAYMENT_ID)
        )


def revise_with_cards(
    history: KeyedHistory, arrivals: DataFrame, touched: DataFrame | None = None
) -> RecomputeScope:
    """Return the per-user recompute scope extended by card, since a payment also affects other users of its card."""
    if not history.rows.exists():
        return history.revise(arrivals)

    def get_same_card_payments(df: DataFrame) -> DataFrame:
        return history.around(df, "card_last_four", CARD_WINDOW)

    subsequent_df = get_same_card_payments(arrivals).filter("_follows").drop("_follows")
    user_scope = history.revise(
        arrivals,
        materialize(
            subsequent_df if touched is None else subsequent_df.unionByName(touched)
        ),
    )
    same_card_df = get_same_card_payments(user_scope.current(user_scope.context)).drop(
        "_follows"
    )
    return user_scope._replace(
        context=materialize(
            deduplicate_payments(user_scope.context.unionByName(same_card_df))
        )
    )


def maintain_rule_results(
    job: StreamJob,
    results_table: Table,
    payments_df: DataFrame,
    history: KeyedHistory,
    rule: Callable[[RecomputeScope], DataFrame],
    build_scope: Callable[
        [KeyedHistory, DataFrame], RecomputeScope
    ] = KeyedHistory.revise,
    prepare: Callable[[RecomputeScope, WriteId], None] | None = None,
) -> None:
    """Incrementally update ``results_table`` with ``rule``, which evaluates each payment in scope against its history.

    If provided, ``prepare`` runs before the rule to update any tables the rule owns.
    """

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        incoming_df = materialize(deduplicate_payments(batch_df))
        scope = build_scope(history, incoming_df)
        if prepare:
            prepare(scope, write_id)
        scope.publish(results_table, scope.current(rule(scope)), write_id)
        history.remember(incoming_df, write_id)

    job.add("payments", payments_df, process_batch)


def raise_comprehensive_alerts(
    job: StreamJob,
    alerts_table: Table,
    payments_df: DataFrame,
    predictions_df: DataFrame,
    wait: int = MAX_PREDICTION_DELAY,
) -> None:
    """Raise velocity and travel alerts immediately, and a model alert when a prediction follows within ``wait``."""
    history = create_user_history(
        job, velocity.TRAILING_WINDOW_SECONDS["5m"] * SECOND, with_last=True
    )
    projected_df = payments_df.select(*travel.TRAVEL_INPUT_COLUMNS)
    alert_candidates_df = model_alerts.select_alert_candidates(predictions_df)
    _maintain_rule_results_with_predictions(
        job,
        alerts_table,
        projected_df,
        alert_candidates_df,
        history,
        wait,
        model_alerts.comprehensive_alerts,
    )


def join_predictions(
    job: StreamJob,
    pairs_table: Table,
    payments_df: DataFrame,
    predictions_df: DataFrame,
    wait: int = MAX_PREDICTION_DELAY,
) -> None:
    """Left join each payment to the predictions made within ``wait`` after it.

    The prediction columns are null until a matching prediction arrives.
    """

    def join_timely_predictions(
        context_df: DataFrame, timely_predictions_df: DataFrame
    ) -> DataFrame:
        joined_df = context_df.join(
            materialize(timely_predictions_df.distinct()), PAYMENT_ID, "left"
        )
        return joined_df.withColumn("wait_ms", model_alerts.prediction_delay_millis())

    history = KeyedHistory(
        job.state("payments"), PAYMENT_ID, "created_at", [PAYMENT_ID], reach=0
    )
    projected_df = payments_df.select(PAYMENT_ID, "user_id", "amount", "created_at")
    _maintain_rule_results_with_predictions(
        job,
        pairs_table,
        projected_df,
        predictions_df.select(*PREDICTION_DEDUP_KEY),
        history,
        wait,
        join_timely_predictions,
    )


def detect_rapid_fire(
    job: StreamJob,
    bursts_table: Table,
    messages_table: Table,
    payments_df: DataFrame,
    watermark_delay: int = WATERMARK_DELAY,
) -> None:
    """Maintain the payment burst windows and publish each window once."""
    windows = create_payment_windows(
        velocity.rapid_fire,
        ["user_id"],
        velocity.RAPID_FIRE_WINDOW,
        velocity.RAPID_FIRE_SLIDE,
    )
    projected_df = payments_df.select(PAYMENT_ID, "user_id", "amount", "created_at")
    maintain_window_table(
        job,
        bursts_table,
        projected_df,
        windows,
        WindowPublisher(job, messages_table, windows, "created_at", watermark_delay),
    )


def publish_minute_volume(
    job: StreamJob,
    volume_table: Table,
    messages_table: Table,
    late_table: Table,
    payments_df: DataFrame,
    watermark_delay: int = WATERMARK_DELAY,
) -> None:
    """Maintain per-minute volume and record late payments that reached the topic after their window closed.

    Each window is published once, based on arrival time, so a future-dated payment cannot close a window early.
    """
    is_late = (
        col("received_at")
        >= floor_to_period("created_at", MINUTE) + MINUTE + MINUTE_GRACE_PERIOD
    )
    on_time_df = payments_df.filter(~is_late).select(
        PAYMENT_ID, "user_id", "amount", "created_at", "received_at"
    )
    windows = create_payment_windows(reports.processing_metrics, [], MINUTE)
    maintain_window_table(
        job,
        volume_table,
        on_time_df,
        windows,
        WindowPublisher(
            job,
            messages_table,
            windows,
            "received_at",
            MINUTE_GRACE_PERIOD + watermark_delay,
        ),
    )
    late_df = payments_df.filter(is_late).select(
        PAYMENT_ID, "created_at", "received_at"
    )
    job.add(
        "left_out",
        late_df,
        lambda batch_df, write_id: late_table.insert_unseen(
            batch_df.distinct(), [PAYMENT_ID], write_id
        ),
    )


def _maintain_rule_results_with_predictions(
    job: StreamJob,
    results_table: Table,
    payments_df: DataFrame,
    predictions_df: DataFrame,
    history: KeyedHistory,
    wait: int,
    rule: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Like :func:`maintain_rule_results`, but ``rule`` takes payments and their predictions made within ``wait``."""
    prediction_store = PredictionStore(job)
    prediction_time_ms = unix_millis("prediction_timestamp")

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        incoming_df = materialize(
            deduplicate_payments(demultiplex_batch(batch_df, "payment"))
        )
        new_predictions_df = demultiplex_batch(batch_df, "prediction")
        invalidated_df = None
        if history.rows.exists():
            archived_payments_df = history.archive.during(
                new_predictions_df, prediction_time_ms - wait, prediction_time_ms
            )
            invalidated_df = materialize(
                archived_payments_df.join(new_predictions_df, PAYMENT_ID, "left_semi")
            )
        scope = history.revise(incoming_df, invalidated_df)
        timely_predictions_df = model_alerts.filter_timely_predictions(
            prediction_store.including(new_predictions_df, scope.context),
            scope.context,
            wait,
        )
        scope.publish(
            results_table,
            scope.current(rule(scope.context, timely_predictions_df)),
            write_id,
        )
        prediction_store.remember(new_predictions_df, write_id)
        history.remember(incoming_df, write_id)

    job.add(
        "payments",
        multiplex_streams(payment=payments_df, prediction=predictions_df),
        process_batch,
    )
