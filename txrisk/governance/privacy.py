"""Data subject requests: right to erasure and data portability."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    parse_json,
    pmod,
    to_json,
    xxhash64,
)

from txrisk.operators.records import union_all, row_to_json
from txrisk.operators.skew import salted_join, profile_keys
from txrisk.storage.outputs import (
    SUPERSEDED_DIR,
    PartitionSpec,
    IncompleteDeletionError,
    publish,
    union_superseded,
)
from txrisk.storage.scratch import materialize

PAYMENT_TABLES = ("transactions_raw", "ledger_transactions")
PII_TABLES = (
    *PAYMENT_TABLES,
    "profile_changes",
    "device_fingerprints",
    "ml_predictions",
    "fraud_labels",
)

_EXPORT_BUCKETS = 64
_EXPORT_SCHEMA = (
    "user_id bigint, table_name string, record_id bigint, record variant, bucket bigint"
)


def get_closed_accounts(profile_changes_df: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest profile change is a delete."""
    is_closed = max_by(col("operation_type") == "delete", "change_seq")
    status_df = profile_changes_df.groupBy("user_id").agg(is_closed.alias("closed"))
    return status_df.filter(col("closed") & col("user_id").isNotNull()).select(
        "user_id"
    )


@dataclass(frozen=True)
class DataSubjects:
    """A set of users and their payments, which link them to tables that have no ``user_id`` column.

    The first column of every table is assumed to be its record ID.
    """

    users: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, users_df: DataFrame, tables: Mapping[str, DataFrame]) -> Self:
        """Build from the distinct users in ``users_df``, looking up their payments in ``PAYMENT_TABLES``."""
        users_df = materialize(users_df)
        payments_df = union_all(
            tables[name].select("transaction_id", "user_id") for name in PAYMENT_TABLES
        )
        return cls(
            users_df,
            materialize(
                _joined(payments_df, users_df, "user_id", "left_semi").distinct()
            ),
        )

    def without(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the subjects' rows removed."""
        return self._tied(df, "left_anti").select(*df.columns)

    def records(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return the subjects' rows in ``df``, each as a complete JSON ``record`` with its ``user_id``."""
        return self._tied(df, "inner").select(
            "user_id",
            lit(table_name).alias("table_name"),
            col(df.columns[0]).alias("record_id"),
            parse_json(row_to_json(df)).alias("record"),
        )

    def verify_absent(self, published_df: DataFrame, output: str) -> None:
        """Raise :class:`IncompleteDeletionError` if any current or superseded data at ``output`` has subject rows."""
        if not self._tied(
            union_superseded(published_df, output), "left_semi"
        ).isEmpty():
            raise IncompleteDeletionError(
                f"{output} still holds rows of erased users. Remove its {SUPERSEDED_DIR} and erase again."
            )

    def _tied(self, df: DataFrame, how: str) -> DataFrame:
        if "user_id" in df.columns:
            return _joined(df, self.users, "user_id", how)
        return _joined(df, self.payments, "transaction_id", how)


class SubjectExport:
    """A JSON Lines export of subject records, partitioned into a fixed number of buckets for fast lookup by user."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def write(self, records_df: DataFrame) -> Self:
        """Overwrite the export with the output of :meth:`DataSubjects.records`."""
        bucketed_df = records_df.withColumn("bucket", _export_bucket(col("user_id")))
        publish(bucketed_df, self._path, PartitionSpec("bucket", "record_id"), "json")
        return self

    def of_user(self, user_id: int) -> DataFrame:
        """Return the exported records for one user."""
        df = self._read().filter(
            (col("bucket") == _export_bucket(lit(user_id)))
            & (col("user_id") == user_id)
        )
        return df.select("table_name", to_json("record").alias("record"))

    def manifest(self) -> DataFrame:
        """Return row counts, distinct ID counts and ID ranges per user and table."""
        return (
            self._read()
            .groupBy("user_id", "table_name")
            .agg(
                count("*").alias("row_count"),
                count_distinct("record_id").alias("distinct_ids"),
                F.min("record_id").alias("first_id"),
                F.max("record_id").alias("last_id"),
            )
        )

    def _read(self) -> DataFrame:
        return self._spark.read.json(str(self._path), _EXPORT_SCHEMA)


def _joined(
    df: DataFrame, subjects_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    id_col = df.columns[0]
    if join_key == id_col:
        return df.join(subjects_df, join_key, how)
    [key_profile] = profile_keys(df, [join_key], identity=[id_col])
    return salted_join(df, subjects_df, key_profile, id_col, how=how)


def _export_bucket(user_id: Column) -> Column:
    return pmod(xxhash64(user_id.cast("bigint")), lit(_EXPORT_BUCKETS))
