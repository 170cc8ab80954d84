"""Domain validation: required fields and allowed values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from txrisk.operators.records import explode_cases


@dataclass(frozen=True)
class DomainSpec:
    """Constraints for a source table: its required fields and the allowed values of its enumerated fields."""

    source_table: str
    record_id: str
    required: Sequence[str] = ()
    codes: Mapping[str, Sequence[str]] = field(default_factory=dict)


# Required fields and allowed values for payments, profile documents and threat reports.
PAYMENT_DOMAIN_SPEC = DomainSpec(
    "transactions_raw",
    "transaction_id",
    required=("currency", "payment_method", "transaction_type", "status"),
    codes={
        "payment_method": (
            "CREDIT_CARD",
            "DEBIT_CARD",
            "BANK_TRANSFER",
            "DIGITAL_WALLET",
            "CRYPTO",
        ),
        "transaction_type": ("PURCHASE", "REFUND", "WITHDRAWAL", "DEPOSIT", "TRANSFER"),
        "status": ("PENDING", "APPROVED", "DECLINED", "BLOCKED", "UNDER_REVIEW"),
    },
)
PROFILES = DomainSpec(
    "profile_changes",
    "change_seq",
    required=(
        "user_id",
        "account_age_days",
        "risk_score",
        "country",
        "preferred_currency",
        "total_transactions",
        "total_amount_lifetime",
        "updated_at",
    ),
)
THREAT_REPORT_DOMAIN_SPEC = DomainSpec(
    "fraud_intel",
    "log_offset",
    codes={
        "indicator_type": ("IP", "EMAIL", "CARD", "DEVICE"),
        "threat_level": ("LOW", "MEDIUM", "HIGH", "CRITICAL"),
    },
)


def violations(records: DataFrame, declaration: DomainSpec) -> DataFrame:
    """Return one row per record and field that violates ``declaration``.

    Deduplication runs last so that only the violations are shuffled.
    """

    def build_violation(name: str, violation_type: str) -> Column:
        found_value = col(name).cast("string").alias("found_value")
        return struct(
            lit(name).alias("field_name"),
            lit(violation_type).alias("violation"),
            found_value,
        )

    return explode_cases(
        records,
        [
            lit(declaration.source_table).alias("source_table"),
            col(declaration.record_id).alias("record_id"),
        ],
        *(
            when(col(name).isNull(), build_violation(name, "missing"))
            for name in declaration.required
        ),
        *(
            when(
                ~col(name).isin(*allowed_values), build_violation(name, "not_in_domain")
            )
            for name, allowed_values in declaration.codes.items()
        ),
    ).distinct()
