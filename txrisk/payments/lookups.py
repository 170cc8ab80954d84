"""Lookup tables used by the payment rules: user profiles, device reputation, threat indicators and fraud labels."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txrisk.operators.measures import LookupAttributes
from txrisk.operators.skew import KeyProfile, salted_join
from txrisk.operators.versions import as_of, get_latest_values
from txrisk.payments.columns import PAYMENT_ID, PAYMENT_ORDER
from txrisk.sources.changes import profile_documents
from txrisk.storage.table import WriteId, Table


@dataclass(frozen=True)
class LookupTable:
    """A lookup table holding the latest non-null value of each column per key. Deletes are ignored."""

    source_table: str
    key: str
    sequence: str
    columns: tuple[str, ...]
    versions: Callable[[DataFrame], DataFrame] = lambda changes: changes

    def latest(self, changes: DataFrame) -> DataFrame:
        """Build the latest snapshot of the table from ``changes``."""
        return self._values(
            get_latest_values(
                self.versions(changes), self.key, self.sequence, self.columns
            )
        )

    def merge(
        self, table: Table, changes: DataFrame, write_id: WriteId | None = None
    ) -> Table:
        """Upsert ``changes`` into ``table``. Changes may be out of order or contain duplicates."""
        versions = self.versions(changes).select(self.key, self.sequence, *self.columns)

        def merge_versions(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
            return get_latest_values(
                updates, self.key, self.sequence, self.columns, existing
            )

        return table.merge(versions, [self.key], merge_versions, write_id)

    def read(self, table: Table) -> DataFrame:
        """Read the key and value columns of a table maintained by :meth:`merge`."""
        return self._values(table.read())

    def _values(self, df: DataFrame) -> DataFrame:
        return df.select(self.key, *self.columns)


PROFILES = LookupTable(
    "profile_changes",
    key="user_id",
    sequence="change_seq",
    columns=(
        "email",
        "account_age_days",
        "kyc_verified",
        "risk_score",
        "country",
        "total_transactions",
        "total_amount_lifetime",
    ),
    versions=profile_documents,
)
DEVICES = LookupTable(
    "device_fingerprints",
    key="device_id",
    sequence="log_offset",
    columns=("is_vpn", "is_proxy", "is_tor", "risk_level"),
)
INDICATORS = LookupTable(
    "fraud_intel",
    key="indicator_key",
    sequence="log_offset",
    columns=("indicator_type", "threat_level", "confidence_score"),
    versions=lambda reports: reports.withColumnRenamed(
        "indicator_value", "indicator_key"
    ),
)
VERDICTS = LookupTable(
    "fraud_labels", key="transaction_id", sequence="label_id", columns=("is_fraud",)
)


def with_profile(
    payments: DataFrame, profiles: DataFrame, user_key_profile: KeyProfile
) -> DataFrame:
    """Join user profile attributes to payments, prefixing ambiguous column names with ``user_``."""
    return salted_join(
        payments, _select_profile_attributes(profiles), user_key_profile, PAYMENT_ID
    )


def user_profile_measure(
    profiles: DataFrame, user_key_profile: KeyProfile
) -> LookupAttributes:
    """Return the measure equivalent of :func:`with_profile`, for plans that already shuffle payments by user."""
    return LookupAttributes(_select_profile_attributes(profiles), user_key_profile)


def with_device(
    payments: DataFrame, reputation: DataFrame, device_key_profile: KeyProfile
) -> DataFrame:
    """Join device reputation attributes to payments."""
    return salted_join(
        payments,
        reputation.withColumnRenamed("risk_level", "device_risk_level"),
        device_key_profile,
        PAYMENT_ID,
    )


def with_indicator(
    payments: DataFrame,
    indicators: DataFrame,
    ip_key_profile: KeyProfile,
    how: str = "left",
) -> DataFrame:
    """Join the threat indicator whose value matches the payment's IP address, regardless of indicator type."""
    return salted_join(
        payments,
        indicators.withColumn("ip_address", col("indicator_key")),
        ip_key_profile,
        PAYMENT_ID,
        how=how,
    )


def with_point_in_time_lookups(
    payments: DataFrame, profile_changes: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Join profile and device attributes as of each payment's event time, so replays do not leak future data."""
    profile_versions = profile_documents(profile_changes).select(
        "user_id",
        "change_seq",
        "account_age_days",
        "kyc_verified",
        "risk_score",
        "country",
        col("updated_at").alias("profile_as_of"),
    )
    device_versions = fingerprints.select(
        "device_id",
        "log_offset",
        *DEVICES.columns,
        col("last_seen_at").alias("device_as_of")
    )
    enriched = as_of(
        payments,
        profile_versions,
        "user_id",
        PAYMENT_ORDER,
        ("profile_as_of", "change_seq"),
    )
    return as_of(
        enriched,
        device_versions,
        "device_id",
        PAYMENT_ORDER,
        ("device_as_of", "log_offset"),
    )


def _select_profile_attributes(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "user_id",
        "account_age_days",
        "kyc_verified",
        col("risk_score").alias("user_risk_score"),
        col("country").alias("user_country"),
        col("total_transactions").alias("user_total_txns"),
        col("total_amount_lifetime").alias("user_lifetime_amount"),
    )
