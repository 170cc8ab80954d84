"""Data quality rules that separate valid records from those to be quarantined."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class QualityRule:
    """A Spark SQL ``condition`` that every record must satisfy in the datasets named by ``subjects``."""

    name: str
    condition: str
    subjects: tuple[str, ...]


# The platform's default data quality rules.
DEFAULT_RULES = (
    QualityRule(
        "transaction_amount_validation",
        "amount > 0 AND amount < 1000000",
        ("transactions", "ledger"),
    ),
    QualityRule(
        "required_fields_check",
        "user_id IS NOT NULL AND created_at IS NOT NULL",
        ("transactions", "ledger", "profiles"),
    ),
    QualityRule(
        "fraud_score_range", "fraud_score >= 0 AND fraud_score <= 100", ("scores",)
    ),
)


def get_rules_for_subject(
    subject: str, rules: Sequence[QualityRule]
) -> list[QualityRule]:
    """Return the rules that apply to ``subject``, sorted by name."""
    return sorted(
        (rule for rule in rules if subject in rule.subjects), key=lambda rule: rule.name
    )


def split(df: DataFrame, rules: Sequence[QualityRule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid records and rejected records with their ``failed_rules``.

    A rule that evaluates to null counts as failed.
    """
    checks = {rule.name: expr(rule.condition).eqNullSafe(True) for rule in rules}
    is_valid = reduce(and_, checks.values(), lit(True))
    failed_rules = array(
        *(when(~passed, name) for name, passed in checks.items())
    ).cast("array<string>")
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "failed_rules", array_compact(failed_rules)
    )


def count_rule_results(
    valid_df: DataFrame, rejected_df: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return the ``checked`` and ``failed`` record counts for each rule."""
    results_df = valid_df.select(lit(None).alias("failed_rules")).unionByName(
        rejected_df.select("failed_rules")
    )
    counts = (
        struct(
            lit(rule.name),
            count("*"),
            count_if(array_contains("failed_rules", rule.name)),
        )
        for rule in rules
    )
    counts_schema = "array<struct<rule: string, checked: bigint, failed: bigint>>"
    return results_df.agg(array(*counts).cast(counts_schema).alias("counts")).select(
        inline("counts")
    )
