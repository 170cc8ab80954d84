"""Reconciliation of the payments table with the ledger database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis

from txrisk.functions.clock import timestamp_literal
from txrisk.storage.table import Table

_MERGE_KEY = ["transaction_id"]


def insert_new_payments(target: Table, payments: DataFrame) -> None:
    """Insert published payments that are not yet in ``target``, preserving earlier ledger corrections."""
    created_at = timestamp_millis("created_at")
    source_df = payments.select(
        *_MERGE_KEY,
        "user_id",
        "merchant_id",
        "amount",
        created_at.alias("created_at"),
        created_at.alias("updated_at"),
        lit("unchanged").alias("action"),
    )
    target.insert_unseen(source_df, _MERGE_KEY)


def merge_ledger(target: Table, ledger: DataFrame, as_of: str) -> None:
    """Update amounts that differ from the ledger and insert unpublished ledger rows.

    Only updated and inserted rows have ``updated_at`` set to ``as_of``.
    """
    fixed_cols = ["user_id", "merchant_id", "created_at"]
    source_df = ledger.select(
        *_MERGE_KEY,
        *fixed_cols,
        col("amount").cast("decimal(15,2)"),
        timestamp_literal(as_of).alias("updated_at"),
        lit("inserted").alias("action"),
    )

    def apply_corrections(existing: DataFrame | None, changes: DataFrame) -> DataFrame:
        if existing is None:
            return changes
        updated = existing.select(*_MERGE_KEY, *fixed_cols).join(
            changes.drop(*fixed_cols), _MERGE_KEY
        )
        return changes.join(existing, _MERGE_KEY, "left_anti").unionByName(
            updated.withColumn("action", lit("updated"))
        )

    target.merge(
        target.unseen(source_df, [*_MERGE_KEY, "amount"]), _MERGE_KEY, apply_corrections
    )
