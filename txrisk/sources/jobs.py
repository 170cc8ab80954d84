"""Batch ingestion jobs. Each job reads its input tables from ``source`` and writes its results under ``output``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txrisk.operators.records import union_all
from txrisk.sources import changes, messages, polling
from txrisk.sources.tables import read_table
from txrisk.storage.outputs import PartitionSpec, publish, publish_all
from txrisk.storage.scratch import resolve_output_path, staged
from txrisk.storage.table import Table


def ledger_poll(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish ledger and merchant rows that are new since the last poll and return the poll statistics."""
    tables = [
        polling.PolledTable(
            "transactions",
            read_table(spark, source, "ledger_transactions"),
            "transaction_id",
        ),
        polling.PolledTable(
            "merchant_info", read_table(spark, source, "merchant_info"), "merchant_id"
        ),
    ]
    reports = polling.poll_tables(tables, resolve_output_path(spark, output))
    return spark.createDataFrame(
        reports, "topic string, poll int, published bigint, without_time bigint"
    )


def legacy_poll(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load unprocessed ledger rows, skipping those loaded by earlier polls."""
    target = Table(spark, resolve_output_path(spark, output))
    polling.load_unprocessed(read_table(spark, source, "ledger_transactions"), target)
    return target.read()


def customer_cdc_unwrap(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tables: Collection[str] = changes.CAPTURED_TABLES,
    renaming: tuple[str, str] = changes.CDC_ROUTE,
) -> DataFrame:
    """Extract after images from the captured tables' CDC events and write them partitioned by destination topic."""
    unwrapped = changes.unwrap_changes(
        read_table(spark, source, "customer_cdc"), tables, renaming
    )
    return publish(unwrapped, output, PartitionSpec("destination", "log_position"))


def order_messages_decode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write decoded orders and dead letters, and return every order message with its decoding status."""
    with staged(
        messages.decode_orders(_messages(spark, source, messages.ORDERS_TOPIC))
    ) as decoded:
        tables = {
            "orders": messages.records(decoded, ["schema_id"]),
            "dead_letters": messages.dead_letters(decoded, ["schema_id"]),
        }
        published = publish_all(spark, tables, output)
    valid_orders = published["orders"].withColumn("status", lit("ok"))
    return union_all(
        [valid_orders, published["dead_letters"].withColumnRenamed("reason", "status")]
    ).select(
        *messages.MESSAGE_KEY,
        "status",
        "schema_id",
        "orderid",
        "ordertime",
        "itemid",
        "orderunits",
        "address.*"
    )


def threat_feed_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Explode the threat service's responses into one record per reported indicator."""
    with staged(
        messages.decode_threat_responses(
            _messages(spark, source, messages.THREAT_TOPIC)
        )
    ) as decoded:
        indicators = messages.position_first(messages.records(decoded))
        tables = {
            "indicators": indicators,
            "dead_letters": messages.dead_letters(decoded),
        }
        return publish_all(spark, tables, output)["indicators"]


def crm_change_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode CRM change events for accounts, contacts and cases."""
    with staged(
        messages.decode_crm_changes(_messages(spark, source, messages.CRM_TOPIC))
    ) as decoded:
        tables = {
            "changes": messages.records(decoded),
            "dead_letters": messages.dead_letters(decoded),
        }
        return publish_all(spark, tables, output)["changes"]


def _messages(spark: SparkSession, source: str, topic: str) -> DataFrame:
    return messages.distinct_messages(
        read_table(spark, source, "landed_messages"), topic
    )
