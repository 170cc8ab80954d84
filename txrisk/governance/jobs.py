"""Governance jobs. Each reads the tables in ``source`` without modifying them and writes under ``output``."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, timestamp_millis

from txrisk.governance import (
    conformance,
    domains,
    masking,
    privacy,
    quality,
    reconciliation,
    retention,
)
from txrisk.operators.records import union_all
from txrisk.payments.feeds import Feeds
from txrisk.sources import messages
from txrisk.sources.changes import filter_profile_writes
from txrisk.sources.tables import read_validated_table, read_payments, read_table
from txrisk.storage.outputs import publish, publish_all
from txrisk.storage.parallel import run_concurrently
from txrisk.storage.scratch import (
    materialize,
    resolve_output_path,
    scratch_scope,
    staged,
)


def quality_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Sequence[quality.QualityRule] = quality.DEFAULT_RULES,
) -> DataFrame:
    """Apply the data quality rules and return the rejected records.

    Writes ``<subject>/valid``, ``<subject>/quarantine`` and ``counts``.
    """
    output = resolve_output_path(spark, output)
    feeds = Feeds(spark, source)
    profiles_df = filter_profile_writes(feeds.table("profile_changes"))

    def validate(
        subject: str, df: DataFrame, id_col: str, deduplicate: bool
    ) -> tuple[DataFrame, DataFrame]:
        subject_rules = quality.get_rules_for_subject(subject, rules)
        subject_col = lit(subject).alias("subject")
        splits = dict(
            zip(("valid", "quarantine"), quality.split(df, subject_rules), strict=True)
        )
        if deduplicate:
            splits = {
                name: split_df.dropDuplicates([id_col])
                for name, split_df in splits.items()
            }
        valid_df, rejected_df = publish_all(
            spark, splits, f"{output}/{subject}"
        ).values()
        return (
            rejected_df.select(
                subject_col, col(id_col).alias("record_id"), "user_id", "failed_rules"
            ),
            quality.count_rule_results(valid_df, rejected_df, subject_rules).select(
                subject_col, "*"
            ),
        )

    tasks = [
        lambda: validate(
            "transactions", feeds.table("transactions_raw"), "transaction_id", True
        ),
        lambda: validate(
            "ledger", feeds.table("ledger_transactions"), "transaction_id", False
        ),
        lambda: validate(
            "profiles",
            profiles_df.selectExpr("*", "full_document.updated_at created_at"),
            "change_seq",
            True,
        ),
        lambda: validate("scores", materialize(feeds.scores), "transaction_id", False),
    ]
    with scratch_scope():
        results = run_concurrently(spark, tasks)
    publish(union_all(counts_df for _, counts_df in results), f"{output}/counts")
    return union_all(rejected_df for rejected_df, _ in results)


def schema_domain_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a report of missing required fields and invalid codes in payments, profiles and threat reports."""
    specs = (
        domains.PAYMENT_DOMAIN_SPEC,
        domains.PROFILES,
        domains.THREAT_REPORT_DOMAIN_SPEC,
    )
    payments_df, changes_df, reports_df = (
        read_validated_table(spark, source, spec.source_table) for spec in specs
    )
    docs_df = changes_df.filter(col("full_document").isNotNull()).select(
        "change_seq", "user_id", "full_document.*"
    )
    return publish(
        union_all(map(domains.violations, (payments_df, docs_df, reports_df), specs)),
        output,
    )


def conform_transaction_shapes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Conform all three historical payment schemas into ``payments`` and write malformed messages to ``quarantine``."""
    read_source = partial(read_table, spark, source)
    short_df = messages.distinct_messages(
        read_source("landed_messages"), messages.SHORT_PAYMENTS_TOPIC
    )
    with staged(messages.decode_short_payments(short_df)) as decoded_df:
        payments_df = conformance.conform_payments(
            read_source("transactions_raw"),
            read_source("ledger_transactions"),
            messages.records(decoded_df),
        )
        tables = {
            "payments": payments_df,
            "quarantine": messages.dead_letters(decoded_df),
        }
        return publish_all(spark, tables, output)["payments"]


def mask_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    masks: Mapping[str, masking.Mask] = masking.DEFAULT_MASKS,
) -> DataFrame:
    """Write a copy of the payments for analysts, with card numbers masked and IP addresses anonymized."""
    return publish(
        masking.apply_masks(read_payments(spark, source).drop("received_at"), masks),
        output,
    )


def mask_profiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    masks: Mapping[str, masking.Mask] = masking.DEFAULT_MASKS,
) -> DataFrame:
    """Write a copy of the profile change log for analysts, with the documents' emails and phone numbers hashed."""
    changes_df = read_table(spark, source, "profile_changes").dropDuplicates(
        ["change_seq"]
    )
    return publish(masking.apply_masks(changes_df, masks), output)


def retention_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: str = "2025-04-26",
    policies: Mapping[str, retention.RetentionPolicy] = retention.DEFAULT_POLICIES,
) -> DataFrame:
    """Split each dataset in ``policies`` into retained and expired rows, and return daily counts of both."""
    output = resolve_output_path(spark, output)
    feeds = Feeds(spark, source)
    paid_at = timestamp_millis("created_at")
    loaders = {
        "transactions": lambda: (
            feeds.table("transactions_raw"),
            "transaction_id",
            paid_at,
        ),
        "alerts": lambda: (
            materialize(feeds.comprehensive_alerts),
            "alert_id",
            col("alert_timestamp"),
        ),
        "scores": lambda: (materialize(feeds.scores), "transaction_id", paid_at),
        "predictions": lambda: (
            feeds.table("ml_predictions"),
            "transaction_id",
            col("prediction_timestamp"),
        ),
    }

    def apply_policy(name: str) -> DataFrame:
        report_df = retention.apply_retention_policy(
            retention.RetentionDataset(*loaders[name]()),
            policies[name],
            as_of,
            f"{output}/{name}",
        )
        return report_df.select(lit(name).alias("dataset"), "*")

    with scratch_scope():
        return union_all(
            run_concurrently(spark, [partial(apply_policy, name) for name in policies])
        )


def subject_erasure(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each PII table without users who closed their account, verify the erasure and return row counts.

    Verification covers every file under ``output``, so the job fails if a superseded output still contains such a user.
    """
    output = resolve_output_path(spark, output)
    tables = _read_pii_tables(spark, source)

    def erase_subjects(subjects: privacy.DataSubjects, name: str) -> DataFrame:
        retained_df = publish(subjects.without(tables[name]), f"{output}/{name}")
        subjects.verify_absent(retained_df, f"{output}/{name}")
        combined_df = (
            tables[name]
            .select(lit(False).alias("after"))
            .union(retained_df.select(lit(True)))
        )
        before = count_if(~col("after"))
        after = count_if("after")
        counts = [
            before.alias("rows_before"),
            (before - after).alias("rows_erased"),
            after.alias("rows_after"),
        ]
        return combined_df.agg(lit(name).alias("table_name"), *counts)

    with scratch_scope():
        subjects = privacy.DataSubjects.of(
            privacy.get_closed_accounts(tables["profile_changes"]), tables
        )
        return union_all(
            run_concurrently(
                spark, [partial(erase_subjects, subjects, name) for name in tables]
            )
        )


def subject_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all records of users who closed their account as JSON, and return the manifest."""
    tables = _read_pii_tables(spark, source)
    with scratch_scope():
        subjects = privacy.DataSubjects.of(
            privacy.get_closed_accounts(tables["profile_changes"]), tables
        )
        record_dfs = run_concurrently(
            spark, [partial(subjects.records, name, df) for name, df in tables.items()]
        )
        return (
            privacy.SubjectExport(spark, resolve_output_path(spark, output))
            .write(union_all(record_dfs))
            .manifest()
        )


def reconcile_ledger_topic(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile the ledger with the payment topic, and write the ``findings`` and their ``summary``."""
    output = resolve_output_path(spark, output)
    ledger_df, topic_df = (
        read_table(spark, source, name)
        for name in ("ledger_transactions", "transactions_raw")
    )
    findings_df = publish(
        reconciliation.reconcile(ledger_df, topic_df), f"{output}/findings"
    )
    publish(
        reconciliation.summarize_findings(findings_df, ledger_df), f"{output}/summary"
    )
    return findings_df


def _read_pii_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in privacy.PII_TABLES}
