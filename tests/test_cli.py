"""Tests for the CLI and SQL views."""

import pytest

from tests.builders import write_source_tables, make_order
from tests.comparison import assert_same_rows
from txrisk import cli
from txrisk.plans.views import register_views
from txrisk.storage.table import Table


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return write_source_tables(
        tmp_path / "in", order_events=[make_order(n, n, 300.0) for n in range(6)]
    )


def test_writes_and_prints_report(spark, source, tmp_path, capsys):
    cli.main(
        [
            "order_review_preview",
            "--source",
            source,
            "--output",
            f"{tmp_path}/out",
            "--size",
            "2",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("log_offset"), [(0,), (1,)]
    )
    assert "BLOCK" in capsys.readouterr().out


def test_passes_options_to_streaming_job(spark, source, tmp_path):
    command = [
        "order_velocity_alerts_stream",
        "--source",
        source,
        "--output",
        f"{tmp_path}/out",
        "--progress",
        f"{tmp_path}/progress",
    ]
    for extra_args, expected_count in (([], 0), (["--flush"], 1)):
        cli.main([*command, *extra_args, "--show", "0"])
        assert Table(spark, tmp_path / "out/messages").read().count() == expected_count


def test_requires_source_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["fraud_scores"])
    assert "--source" in capsys.readouterr().err


def test_tables_and_jobs_can_be_queried_in_sql(spark, source):
    register_views(spark, source, ["order_events", "order_value_alerts"])
    count_df = spark.sql(
        "SELECT count(*) FROM order_events JOIN order_value_alerts USING (log_offset)"
    )
    assert count_df.first()[0] == 6
