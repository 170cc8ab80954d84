"""Streaming job entry points.

Each job streams new files from its input tables under ``source``, writes tables under ``output`` and checkpoints to
``progress``. It runs according to :class:`txrisk.streaming.job.StreamOptions`, then returns its main output table.
Durations are in milliseconds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from txrisk.functions.clock import HOUR, SECOND
from txrisk.operators.records import from_messages
from txrisk.orders.reports import summarize_decisions
from txrisk.payments import (
    amounts,
    behavior,
    features,
    rings,
    rule_alerts,
    scoring,
    travel,
    velocity,
)
from txrisk.payments.amounts import BASELINE_WINDOW
from txrisk.payments.columns import PAYMENT_ID
from txrisk.payments.enrichment import CARD_WINDOW, USER_WINDOW
from txrisk.payments.feeds import Feeds
from txrisk.payments.lookups import DEVICES
from txrisk.payments.model_alerts import MAX_PREDICTION_DELAY
from txrisk.sources import changes, messages
from txrisk.sources.tables import (
    PAYMENT_DEDUP_KEY,
    read_table,
    stream_files,
    stream_table,
)
from txrisk.streaming import ingest, orders, payments
from txrisk.streaming.baselines import Baselines
from txrisk.streaming.history import RecomputeScope
from txrisk.streaming.job import StreamJob, StreamOptions
from txrisk.streaming.windows import (
    WATERMARK_DELAY,
    WindowAggregation,
    maintain_window_table,
)


def fraud_scores_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score payments using point-in-time profile and device data."""
    job = StreamJob(spark, output, progress, options)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        profiles_df = scope.relevant(
            read_table(spark, source, "profile_changes"), "user_id"
        )
        fingerprints_df = scope.relevant(
            read_table(spark, source, "device_fingerprints"), "device_id"
        )
        return scoring.score_point_in_time(scope.context, profiles_df, fingerprints_df)

    payments_df = _read_payment_stream(job, source, *scoring.SCORE_INPUT_COLUMNS)
    payments.maintain_rule_results(
        job,
        job.table("scores"),
        payments_df,
        payments.create_user_history(job, USER_WINDOW),
        apply_rule,
    )
    job.run()
    return job.table("scores").read()


def comprehensive_alerts_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
    wait: int = MAX_PREDICTION_DELAY,
) -> DataFrame:
    """Raise model, velocity and travel alerts, allowing a prediction delay of ``wait`` (five minutes by default)."""
    job = StreamJob(spark, output, progress, options)
    payments_df = _read_table_stream(job, source, "transactions_raw")
    predictions_df = _read_table_stream(job, source, "ml_predictions")
    payments.raise_comprehensive_alerts(
        job, job.table("alerts"), payments_df, predictions_df, wait
    )
    job.run()
    return job.table("alerts").read()


def impossible_travel_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track each user's last location and alert when the next payment implies a speed above 800 km/h."""
    job = StreamJob(spark, output, progress, options)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        return travel.impossible_travel(scope.context)

    payments_df = _read_payment_stream(job, source, *travel.TRAVEL_INPUT_COLUMNS)
    history = payments.create_user_history(job, 0, with_last=True)
    payments.maintain_rule_results(
        job, job.table("alerts"), payments_df, history, apply_rule
    )
    job.run()
    return job.table("alerts").read()


def rule_alerts_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Raise alerts from the four rule-based detectors, using lookup data as of processing time."""
    job = StreamJob(spark, output, progress, options)
    baselines = Baselines(job)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        feeds = Feeds(spark, source)
        profiles_df = scope.relevant(feeds.profiles, "user_id")
        devices_df = scope.relevant(feeds.devices, "device_id")
        carried_totals = baselines.carried(scope)
        return rule_alerts.rule_alerts(
            scope.context,
            profiles_df,
            devices_df,
            feeds.indicators,
            carried=carried_totals,
        )

    payments_df = _read_payment_stream(
        job,
        source,
        *travel.TRAVEL_INPUT_COLUMNS,
        "amount",
        "card_last_four",
        "device_id",
        "ip_address"
    )
    payments.maintain_rule_results(
        job,
        job.table("alerts"),
        payments_df,
        baselines.history,
        apply_rule,
        payments.revise_with_cards,
        baselines.add,
    )
    job.run()
    return job.table("alerts").read()


def account_takeover_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Alert on large payments from a device that the user did not use between 30 days and one day earlier."""
    job = StreamJob(spark, output, progress, options)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        return behavior.account_takeover(scope.context)

    payments_df = _read_payment_stream(job, source, "amount", "device_id", "ip_address")
    history = payments.create_user_history(job, BASELINE_WINDOW)
    payments.maintain_rule_results(
        job, job.table("alerts"), payments_df, history, apply_rule
    )
    job.run()
    return job.table("alerts").read()


def behavioral_anomalies_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Alert on payments that deviate sharply from the user's baseline for the previous 30-day window."""
    job = StreamJob(spark, output, progress, options)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        return behavior.behavioral_anomalies(scope.context)

    payments_df = _read_payment_stream(job, source, "amount", "merchant_id")
    history = payments.create_user_history(job, 2 * BASELINE_WINDOW)
    payments.maintain_rule_results(
        job, job.table("alerts"), payments_df, history, apply_rule
    )
    job.run()
    return job.table("alerts").read()


def amount_escalation_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Flag payments that complete a user's run of four strictly increasing amounts, regardless of time gaps."""
    job = StreamJob(spark, output, progress, options)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        return amounts.amount_escalation(scope.context)

    history = payments.create_user_history(
        job, 0, with_last=True, depth=amounts.ESCALATION_MIN_INCREASES
    )
    payments.maintain_rule_results(
        job,
        job.table("marks"),
        _read_payment_stream(job, source, "amount"),
        history,
        apply_rule,
    )
    job.run()
    return job.table("marks").read()


def velocity_analysis_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain trailing-window counts, totals and distinct merchants and IP addresses for each payment."""
    job = StreamJob(spark, output, progress, options)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        return velocity.velocity_analysis(scope.context)

    payments_df = _read_payment_stream(
        job, source, "amount", "merchant_id", "ip_address"
    )
    history = payments.create_user_history(
        job, max(velocity.TRAILING_WINDOW_SECONDS.values()) * SECOND
    )
    payments.maintain_rule_results(
        job, job.table("measures"), payments_df, history, apply_rule
    )
    job.run()
    return job.table("measures").read()


def ml_features_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain model features for each payment, using profiles as of processing time."""
    job = StreamJob(spark, output, progress, options)
    baselines = Baselines(job, windows=2)

    def apply_rule(scope: RecomputeScope) -> DataFrame:
        profiles_df = scope.relevant(Feeds(spark, source).profiles, "user_id")
        return features.ml_features(
            scope.context, profiles_df, totals=baselines.previous(scope)
        )

    payments_df = _read_payment_stream(
        job, source, *travel.TRAVEL_INPUT_COLUMNS, "amount", "merchant_id", "ip_address"
    )
    payments.maintain_rule_results(
        job,
        job.table("features"),
        payments_df,
        baselines.history,
        apply_rule,
        prepare=baselines.add,
    )
    job.run()
    return job.table("features").read()


def user_velocity_5m_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each user's payment count, total amount and merchants per five-minute window."""
    windows = payments.create_payment_windows(
        velocity.user_velocity_5m, ["user_id"], USER_WINDOW
    )
    return _build_window_table(
        StreamJob(spark, output, progress, options),
        source,
        windows,
        "amount",
        "merchant_id",
    )


def user_velocity_1h_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each user's payment count, total amount and distinct merchants and IP addresses per hour."""
    windows = payments.create_payment_windows(
        velocity.user_velocity_1h, ["user_id"], HOUR
    )
    columns = ["amount", "merchant_id", "ip_address"]
    return _build_window_table(
        StreamJob(spark, output, progress, options), source, windows, *columns
    )


def card_velocity_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each card suffix's users, payment count and total amount per ten-minute window."""
    windows = payments.create_payment_windows(
        velocity.card_velocity, ["card_last_four"], CARD_WINDOW
    )
    return _build_window_table(
        StreamJob(spark, output, progress, options),
        source,
        windows,
        "amount",
        "card_last_four",
    )


def merchant_hopping_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Detect users who pay five distinct merchants within a five-minute window."""
    windows = payments.create_payment_windows(
        velocity.merchant_hopping, ["user_id"], USER_WINDOW
    )
    return _build_window_table(
        StreamJob(spark, output, progress, options), source, windows, "merchant_id"
    )


def user_amount_stats_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the mean and standard deviation of each user's payment amounts per 30-day window."""
    windows = payments.create_payment_windows(
        amounts.user_amount_stats, ["user_id"], BASELINE_WINDOW
    )
    return _build_window_table(
        StreamJob(spark, output, progress, options), source, windows, "amount"
    )


def fraud_rings_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Detect devices and IP addresses shared by three or more paying users within an hour."""
    job = StreamJob(spark, output, progress, options)
    links_df = rings.explode_payment_links(
        _read_table_stream(job, source, "transactions_raw")
    )
    windows = WindowAggregation(
        rings.rings_of_links,
        rings.LINK_KEY,
        "created_at",
        ["link_type", PAYMENT_ID],
        HOUR,
    )
    maintain_window_table(job, job.table("rings"), links_df, windows)
    job.run()
    return job.table("rings").read()


def rapid_fire_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
    delay: int = WATERMARK_DELAY,
) -> DataFrame:
    """Detect five or more payments by one user within a sliding 30-second window."""
    job = StreamJob(spark, output, progress, options)
    payments_df = _read_table_stream(job, source, "transactions_raw")
    payments.detect_rapid_fire(
        job, job.table("bursts"), job.table("messages"), payments_df, delay
    )
    job.run()
    return job.table("bursts").read()


def processing_metrics_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
    delay: int = WATERMARK_DELAY,
) -> DataFrame:
    """Publish per-minute volume. Late payments are excluded, written to ``left_out`` and counted in ``report``."""
    job = StreamJob(spark, output, progress, options)
    volume_table = job.table("minutes")
    late_table = job.table("left_out")
    payments_df = _read_table_stream(job, source, "transactions_raw")
    payments.publish_minute_volume(
        job, volume_table, job.table("messages"), late_table, payments_df, delay
    )
    job.run()
    job.table("report").replace(
        late_table.read().agg(count("*").alias("late_transactions"))
    )
    return volume_table.read()


def prediction_join_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
    wait: int = MAX_PREDICTION_DELAY,
) -> DataFrame:
    """Left join payments to predictions made within ``wait`` after them, keeping unmatched payments."""
    job = StreamJob(spark, output, progress, options)
    payments_df = _read_table_stream(job, source, "transactions_raw")
    predictions_df = _read_table_stream(job, source, "ml_predictions")
    payments.join_predictions(
        job, job.table("pairs"), payments_df, predictions_df, wait
    )
    job.run()
    return job.table("pairs").read()


def order_detector_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score raw order messages with a five-minute lookback per address, and publish alerts and a summary ``report``."""
    job = StreamJob(spark, output, progress, options)
    alerts_table = job.table("alerts")
    decisions_table = job.table("decisions")
    raw_messages_df = _read_table_stream(job, source, "landed_messages")
    orders.detect_orders(
        job, alerts_table, decisions_table, job.table("dead_letters"), raw_messages_df
    )
    job.run()
    job.table("report").replace(summarize_decisions(decisions_table.read()))
    return from_messages(alerts_table.read(), orders.HISTORY_ALERT)


def order_value_alerts_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Publish an alert for every order worth more than 200."""
    job = StreamJob(spark, output, progress, options)
    orders.alert_on_value(
        job, job.table("alerts"), _read_table_stream(job, source, "order_events")
    )
    job.run()
    return from_messages(job.table("alerts").read(), orders.VALUE_ALERT)


def order_velocity_alerts_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
    delay: int = WATERMARK_DELAY,
) -> DataFrame:
    """Publish an alert for every five-minute window with more than five orders from one address."""
    job = StreamJob(spark, output, progress, options)
    orders_df = _read_table_stream(job, source, "order_events")
    orders.alert_on_velocity(
        job, job.table("alerts"), job.table("messages"), orders_df, delay
    )
    job.run()
    return job.table("alerts").read()


def state_analytics_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a live ranking of states by order count."""
    job = StreamJob(spark, output, progress, options)
    orders.rank_states(
        job, job.table("ranking"), _read_table_stream(job, source, "order_events")
    )
    job.run()
    return job.table("ranking").read()


def order_dedup_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate orders by ID, flatten them and write the number of dropped duplicates to ``report``."""
    job = StreamJob(spark, output, progress, options)
    orders_table = job.table("orders")
    orders.deduplicate_orders(
        job, orders_table, _read_table_stream(job, source, "order_events")
    )
    job.run()
    job.table("report").replace(orders.repeat_report(orders_table))
    return orders.distinct_orders(orders_table)


def device_reputation_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the latest VPN, proxy, Tor and risk indicators for each device."""
    job = StreamJob(spark, output, progress, options)
    ingest.maintain_lookup(
        job,
        job.table("devices"),
        DEVICES,
        _read_table_stream(job, source, DEVICES.source_table),
    )
    job.run()
    return DEVICES.read(job.table("devices"))


def profile_change_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Convert the profile store's change stream into a feed of full documents, dropping delete events."""
    job = StreamJob(spark, output, progress, options)
    change_stream = _read_table_stream(job, source, "profile_changes")
    ingest.publish_profiles(job, job.table("documents"), change_stream)
    job.run()
    return from_messages(
        job.table("documents").read(), changes.profile_documents(change_stream).schema
    )


def customer_cdc_replica(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain replicas of the customer, account and identity-check tables from CDC events."""
    job = StreamJob(spark, output, progress, options)
    ingest.maintain_replica(
        job, job.table("replica"), _read_table_stream(job, source, "customer_cdc")
    )
    job.run()
    return changes.read_active_replica_rows(job.table("replica")).drop("source_db")


def webhook_events_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
    start: ingest.Start = "earliest",
) -> DataFrame:
    """Parse webhook payloads, each a single event or a list of events, into one record per event."""
    job = StreamJob(spark, output, progress, options)
    topic = messages.WEBHOOK_TOPIC
    events_table = job.table("events")
    existing_messages_df = messages.on_topic(
        read_table(spark, source, "landed_messages"), topic
    )
    raw_messages_df = ingest.starting_at(
        job,
        _read_table_stream(job, source, "landed_messages"),
        start,
        existing_messages_df,
    )
    ingest.ingest_topic(
        job,
        events_table,
        job.table("dead_letters"),
        raw_messages_df,
        topic,
        messages.decode_webhook_bodies,
    )
    job.run()
    return messages.position_first(events_table.read())


def replay_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Replay each payment Parquet file in the ``source`` directory tree once and return a replay summary."""
    job = StreamJob(spark, output, progress, options)
    archived_payments_df = stream_files(
        spark, source, "transactions_raw", options.files_per_batch
    )
    ingest.replay_files(job, job.table("payments"), archived_payments_df)
    job.run()
    return ingest.deliveries(job.table("payments").read())


def _read_table_stream(job: StreamJob, source: str, table_name: str) -> DataFrame:
    return stream_table(job.spark, source, table_name, job.options.files_per_batch)


def _read_payment_stream(job: StreamJob, source: str, *columns: str) -> DataFrame:
    return _read_table_stream(job, source, "transactions_raw").select(
        *dict.fromkeys([*PAYMENT_DEDUP_KEY, *columns])
    )


def _build_window_table(
    job: StreamJob, source: str, windows: WindowAggregation, *columns: str
) -> DataFrame:
    maintain_window_table(
        job, job.table("windows"), _read_payment_stream(job, source, *columns), windows
    )
    job.run()
    return job.table("windows").read()
