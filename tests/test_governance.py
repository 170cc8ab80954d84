"""Tests for the governance jobs' persisted outputs as well as their return values. All personal data is synthetic."""

import hashlib
import json
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.builders import (
    write_source_tables,
    make_payment,
    prediction,
    make_profile_change,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from txrisk.functions.clock import DAY
from txrisk.governance import conformance, jobs, masking, privacy
from txrisk.governance.quality import QualityRule
from txrisk.governance.retention import RetentionPolicy
from txrisk.schemas import TABLE_SCHEMAS
from txrisk.storage.outputs import SUPERSEDED_DIR, IncompleteDeletionError
from txrisk.storage.table import Table


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write source tables where user 1's account is deleted and user 2's is deleted, then recreated."""
    tables = {
        "transactions_raw": [
            make_payment(1, -1),
            make_payment(1, -1),
            make_payment(2, 0, user_id=2),
            make_payment(3, DAY, 500, user_id=2),
        ],
        "ml_predictions": [
            prediction(1, 0.5, -1, feature_importance={"amount": 0.25}),
            prediction(3, 0.5, DAY),
        ],
        "profile_changes": [
            make_profile_change(1, email="one@example.invalid"),
            make_profile_change(2, operation="delete"),
            make_profile_change(3, 2, "delete"),
            make_profile_change(4, 2, "insert", country="XX"),
        ],
    }
    return write_source_tables(
        tmp_path_factory.mktemp("governance"),
        **{**dict.fromkeys(TABLE_SCHEMAS, ()), **tables},
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_quality_gate_splits_valid_and_quarantined_records(
    spark, source, tmp_path, stored
):
    rules = [
        QualityRule("small", "amount < 100", ("transactions",)),
        QualityRule("known", "user_id > 0", ("transactions",)),
    ]
    assert_same_rows(
        jobs.quality_gate(spark, source, tmp_path, rules),
        [("transactions", 3, 2, ["small"])],
    )
    assert_same_rows(
        stored("transactions/valid").select("transaction_id"), [(1,), (2,)]
    )
    assert_same_rows(
        stored("counts"),
        [("transactions", "small", 3, 1), ("transactions", "known", 3, 0)],
    )
    assert stored("scores/valid").count() == 3


def test_conform_to_schema_casts_types_and_fills_defaults(spark):
    legacy_df = spark.sql("SELECT '7' AS id, 'x' AS amount, 1 AS retired")
    target_schema = StructType.fromDDL(
        "id bigint, amount double, verified boolean, note string"
    )
    assert_same_rows(
        conformance.conform_to_schema(legacy_df, target_schema, {"verified": False}),
        [(7, None, False, None)],
    )


def test_masking_supports_fields_nested_in_arrays_and_custom_masks(spark):
    input_df = spark.sql(
        "SELECT array(named_struct('email', 'a', 'note', 'b')) AS contacts, 'secret' AS pin"
    )
    masked_df = masking.apply_masks(
        input_df, {**masking.DEFAULT_MASKS, "pin": masking.mask_all_but_last(1)}
    )
    assert_same_rows(masked_df, [([(hashlib.sha256(b"a").hexdigest(), "b")], "*****t")])


def test_retention_sweep_incrementally_archives_expired_rows_and_late_duplicates(
    spark, tmp_path, stored
):
    sweeps = [
        (
            [make_payment(1, -1), make_payment(2, 0), make_payment(3, DAY)],
            "2025-03-14",
            [1],
            [2, 3],
        ),
        ([], "2025-03-14", [1], [2, 3]),
        ([make_payment(1, -1)], "2025-03-15", [1, 1, 2], [3]),
    ]
    for rows, as_of, archived_ids, retained_ids in sweeps:
        source = write_source_tables(tmp_path / "in", transactions_raw=rows)
        jobs.retention_sweep(
            spark,
            source,
            tmp_path,
            as_of,
            {"transactions": RetentionPolicy(1, "archive")},
        )
        assert_same_rows(
            Table(spark, tmp_path / "transactions/archive")
            .read()
            .select("transaction_id"),
            zip(archived_ids),
        )
        assert_same_rows(
            stored("transactions/kept").select("transaction_id"), zip(retained_ids)
        )


def test_retention_sweep_fails_until_expired_predictions_are_purged_from_all_files(
    spark, source, tmp_path
):
    def run_sweep(as_of):
        jobs.retention_sweep(
            spark,
            source,
            tmp_path,
            as_of,
            {"predictions": RetentionPolicy(1, "delete")},
        )

    run_sweep("2025-03-13")
    with pytest.raises(IncompleteDeletionError, match=SUPERSEDED_DIR):
        run_sweep("2025-03-14")
    shutil.rmtree(tmp_path / "predictions/kept" / SUPERSEDED_DIR)
    run_sweep("2025-03-14")
    files = (tmp_path / "predictions/kept").rglob("*.parquet")
    assert {
        row["transaction_id"]
        for file in files
        for row in pq.read_table(file).to_pylist()
    } == {3}
    assert not (tmp_path / "predictions/archive").exists()


def test_erasure_fails_when_previous_output_contains_user(spark, tmp_path):
    source = write_source_tables(
        tmp_path / "in",
        **{**dict.fromkeys(TABLE_SCHEMAS, ()), "transactions_raw": [make_payment(1)]},
    )
    jobs.subject_erasure(spark, source, tmp_path / "out")
    write_source_tables(
        tmp_path / "in", profile_changes=[make_profile_change(1, operation="delete")]
    )
    with pytest.raises(IncompleteDeletionError, match="transactions_raw"):
        jobs.subject_erasure(spark, source, tmp_path / "out")


def test_erasure_cascades_to_tables_referencing_payments(
    spark, source, tmp_path, stored
):
    jobs.subject_erasure(spark, source, tmp_path)
    assert_same_rows(stored("ml_predictions").select("transaction_id"), [(3,)])
    assert_same_rows(stored("profile_changes").select("change_seq"), [(3,), (4,)])
    assert stored("transactions_raw").schema == StructType.fromDDL(
        TABLE_SCHEMAS["transactions_raw"]
    )


def test_incomplete_erasure_fails(spark, source, monkeypatch):
    monkeypatch.setattr(privacy.DataSubjects, "without", lambda _, df: df)
    with pytest.raises(IncompleteDeletionError):
        jobs.subject_erasure(spark, source)


def test_subject_export_writes_json_lines_and_supports_lookup_by_user(
    spark, source, tmp_path
):
    jobs.subject_export(spark, source, tmp_path)
    exported_rows = [
        json.loads(line)
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert Counter((row["user_id"], row["table_name"]) for row in exported_rows) == {
        (1, "transactions_raw"): 2,
        (1, "profile_changes"): 2,
        (1, "ml_predictions"): 1,
    }
    export = privacy.SubjectExport(spark, tmp_path)
    [(_, record)] = collect_sorted_rows(
        export.of_user(1).filter(col("table_name") == "ml_predictions")
    )
    assert json.loads(record)["feature_importance"] == {"amount": 0.25}
    assert export.of_user(2).isEmpty()


def test_reconciliation_summary_matches_finding_counts(
    spark, awkward, awkward_source, tmp_path, stored
):
    counts = Counter(
        finding
        for (finding,) in collect_sorted_rows(
            jobs.reconcile_ledger_topic(spark, awkward_source, tmp_path).select(
                "finding"
            )
        )
    )
    source_count = len(awkward["ledger_transactions"])
    expected = {
        **counts,
        "source_rows": source_count,
        "delivered_share": (source_count - counts["missing"]) / source_count,
    }
    assert stored("summary").first().asDict() == expected
