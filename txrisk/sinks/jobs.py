"""Batch sink jobs. Each job reads its input tables from ``source`` and writes its results under ``output``."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from txrisk.functions.clock import epoch_millis, utc_date
from txrisk.operators.records import union_all
from txrisk.operators.sizing import use_small_scan_partitions
from txrisk.payments.feeds import Feeds
from txrisk.payments.reports import decision_metrics
from txrisk.payments.scoring import score
from txrisk.sinks import audit, cache, cases, ledger, outbox, search, topics
from txrisk.sinks.lake import Lake
from txrisk.sinks.warehouse import WAREHOUSE_TABLES, TopicTables
from txrisk.sources.changes import profile_documents
from txrisk.storage.outputs import publish
from txrisk.storage.parallel import run_concurrently
from txrisk.storage.scratch import resolve_output_path, staged
from txrisk.storage.table import Table


def search_index_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert scores and both alert feeds into daily indexes, then delete alerts cleared by investigators."""
    feeds = Feeds(spark, source)
    indexes = Table(spark, resolve_output_path(spark, output))
    with staged(
        search.alert_writes(feeds.rule_alerts, feeds.comprehensive_alerts)
    ) as alerts:
        search.apply_writes(
            indexes, search.score_writes(feeds.scores).unionByName(alerts)
        )
        search.apply_writes(indexes, search.cleared(alerts, feeds.verdicts))
    return indexes.read().drop("document")


def case_table_sync(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the comprehensive alerts into the investigators' case table."""
    table = Table(spark, resolve_output_path(spark, output))
    cases.upsert_cases(
        table, Feeds(spark, source).comprehensive_alerts, table.next_load()
    )
    return table.read()


def crm_case_sync(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert a CRM case for each comprehensive alert and report whether it was created or updated."""
    table = Table(spark, resolve_output_path(spark, output))
    write_id = table.next_load()
    cases.sync_crm_cases(table, Feeds(spark, source).comprehensive_alerts, write_id)
    return cases.crm_load_outcome(table, write_id)


def audit_log_sync(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Record every score and comprehensive alert in the audit collection."""
    feeds = Feeds(spark, source)
    collection = Table(spark, resolve_output_path(spark, output))
    audit.record(
        collection, feeds.scores, feeds.comprehensive_alerts, collection.next_load()
    )
    return collection.read()


def warehouse_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table_names: Mapping[str, str] = WAREHOUSE_TABLES,
) -> DataFrame:
    """Upsert into the four warehouse tables and return control totals computed from the stored data."""
    feeds = Feeds(spark, source)
    warehouse = TopicTables(spark, resolve_output_path(spark, output), table_names)
    warehouse.upsert({topics.ENRICHED: feeds.enriched, topics.PROFILES: feeds.profiles})
    # Scoring is a row-level transformation, so reading the stored table avoids repeating the enrichment shuffles.
    scores = score(warehouse.table(topics.ENRICHED).read())
    warehouse.upsert(
        {topics.SCORES: scores, topics.DECISION_METRICS: decision_metrics(scores)}
    )

    day = utc_date("created_at").cast("string")
    control_specs = {
        topics.ENRICHED: (day, "total_amount_1h"),
        topics.SCORES: (day, "fraud_score"),
        topics.PROFILES: (lit("all"), "total_amount_lifetime"),
        topics.DECISION_METRICS: (
            substring_index("window_start", " ", 1),
            "total_transactions",
        ),
    }
    return union_all(
        warehouse.control_totals(topic, *spec) for topic, spec in control_specs.items()
    )


def lake_hourly_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export enriched payments, comprehensive alerts and predictions to hourly partitions and return the manifest."""
    feeds = Feeds(spark, source)
    lake = Lake(spark, resolve_output_path(spark, output))
    exports = {
        topics.ENRICHED: feeds.enriched,
        topics.COMPREHENSIVE_ALERTS: feeds.comprehensive_alerts,
        topics.PREDICTIONS: feeds.table("ml_predictions"),
    }

    def export_topic(topic: str) -> DataFrame:
        lake.export(topic, exports[topic], in_time_order=topic == topics.ENRICHED)
        return lake.manifest(topic)

    with use_small_scan_partitions(spark):
        return union_all(
            run_concurrently(spark, [partial(export_topic, topic) for topic in exports])
        )


def notification_outbox(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    routing_key: str = outbox.DEFAULT_ROUTING_KEY,
) -> DataFrame:
    """Queue chat messages for critical alerts and pager events for critical and high-severity alerts."""
    queue = Table(spark, resolve_output_path(spark, output))
    outbox.queue_notifications(
        queue, Feeds(spark, source).comprehensive_alerts, routing_key
    )
    return queue.read()


def block_request_batches(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Queue blocked payments for the gateway in batches of ten IDs and return each payment with its request."""
    queue = Table(spark, resolve_output_path(spark, output))
    outbox.queue_block_requests(queue, Feeds(spark, source).scores)
    return outbox.requested_blocks(queue)


def cache_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: str = "2025-04-26",
) -> DataFrame:
    """Write a point-in-time snapshot of the score and profile cache at ``as_of``."""
    feeds = Feeds(spark, source)
    documents = profile_documents(feeds.table("profile_changes"))
    return publish(cache.snapshot(feeds.scores, documents, epoch_millis(as_of)), output)


def ledger_update_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: str = "2025-04-27",
) -> DataFrame:
    """Insert new published payments, then merge in the ledger's corrections and unpublished rows."""
    feeds = Feeds(spark, source)
    target = Table(spark, resolve_output_path(spark, output))
    ledger.insert_new_payments(target, feeds.payments)
    ledger.merge_ledger(target, feeds.table("ledger_transactions"), as_of)
    return target.read()
