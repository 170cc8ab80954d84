"""Change data capture (CDC) feeds from the profile store and the customer databases."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from txrisk.operators.records import route_topic
from txrisk.operators.versions import get_latest_rows
from txrisk.storage.table import WriteId, Table

# Operations that carry an after image, for the profile store and the databases (r = snapshot, c = create, u = update).
DOCUMENT_OPERATIONS = ("insert", "update", "replace")
ROW_OPERATIONS = ("r", "c", "u")

# The captured tables, their topic prefix, and the (pattern, replacement) pair used to rename those topics.
CAPTURED_TABLES = (
    "customer_db.customers",
    "customer_db.accounts",
    "customer_db.kyc_data",
)
CDC_TOPIC_PREFIX = "mysql-cdc"
CDC_ROUTE = (".*", "mysql-$0")


def filter_profile_writes(changes: DataFrame) -> DataFrame:
    """Return profile insert, update and replace events, including those without a full document."""
    return changes.filter(col("operation_type").isin(*DOCUMENT_OPERATIONS))


def profile_documents(changes: DataFrame) -> DataFrame:
    """Flatten each profile document version into a row. Deletes are excluded and duplicates are retained."""
    writes = filter_profile_writes(changes).filter(col("full_document").isNotNull())
    return writes.select("change_seq", "user_id", "full_document.*")


def extract_row_changes(
    envelopes: DataFrame, tables: Collection[str] = CAPTURED_TABLES
) -> DataFrame:
    """Extract the change events for ``tables``, given as ``database.table`` names.

    ``row_image`` holds the after image and is null for deletes.
    """
    table_filter = lit(False)
    for qualified_name in tables:
        database, table = qualified_name.split(".", 1)
        table_filter |= (col("source_db") == database) & (col("source_table") == table)
    row_image = when(col("op").isin(*ROW_OPERATIONS), col("after_image"))
    return envelopes.filter(table_filter).select(
        "source_db",
        "source_table",
        "row_key",
        row_image.alias("row_image"),
        "log_position",
        "ts_ms",
    )


def unwrap_changes(
    envelopes: DataFrame,
    tables: Collection[str] = CAPTURED_TABLES,
    renaming: tuple[str, str] = CDC_ROUTE,
) -> DataFrame:
    """Deduplicate change events and route each to its table's renamed topic.

    Tombstones are retained so that consumers can apply deletes.
    """
    topic = concat_ws(".", lit(CDC_TOPIC_PREFIX), "source_db", "source_table")
    return (
        extract_row_changes(envelopes, tables)
        .dropDuplicates(["log_position"])
        .select(
            "log_position",
            route_topic(topic, *renaming).alias("destination"),
            "row_key",
            "row_image",
            col("row_image").isNull().alias("is_tombstone"),
        )
    )


def apply_to_replica(
    replica: Table, changes: DataFrame, write_id: WriteId | None = None
) -> None:
    """Merge the output of :func:`extract_row_changes` into ``replica``, keeping the highest log position per key.

    Deleted keys are retained as tombstones so that older, late-arriving changes cannot reinsert them.
    """
    keys = ["source_db", "source_table", "row_key"]

    def keep_latest(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        return (
            updates
            if existing is None
            else get_latest_rows(existing.unionByName(updates), keys, "log_position")
        )

    replica.merge(
        get_latest_rows(changes, keys, "log_position"), keys, keep_latest, write_id
    )


def read_active_replica_rows(replica: Table) -> DataFrame:
    """Read the replica's current rows, excluding tombstones."""
    return replica.read().filter(col("row_image").isNotNull())
