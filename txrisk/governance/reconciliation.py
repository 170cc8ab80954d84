"""Source-to-sink reconciliation between the ledger database and the payment topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from txrisk.operators.records import explode_cases

FINDING_TYPES = ("missing", "extra", "duplicated", "amount_differs")


def reconcile(ledger_df: DataFrame, topic_df: DataFrame) -> DataFrame:
    """Compare the ledger with the topic and return one row per payment and finding.

    The ledger retains only recent rows, so topic records that predate them are not reported as ``extra``.
    """
    source_df = ledger_df.groupBy("transaction_id").agg(
        count("*").alias("source_rows"),
        F.max("amount").cast("decimal(15,2)").alias("source_amount"),
    )
    sink_df = topic_df.groupBy("transaction_id").agg(
        count("*").alias("sink_rows"),
        F.max("amount").alias("sink_amount"),
        F.max("created_at").alias("created_at"),
    )
    ledger_start_time = ledger_df.agg(F.min("created_at")).scalar()
    conditions = (
        col("sink_rows") == 0,
        (col("source_rows") == 0)
        & (timestamp_millis("created_at") >= ledger_start_time),
        col("sink_rows") > 1,
        col("source_amount") != col("sink_amount"),
    )
    metric_cols = ["source_rows", "sink_rows", "source_amount", "sink_amount"]
    return explode_cases(
        source_df.join(sink_df, "transaction_id", "full").fillna(
            0, ["source_rows", "sink_rows"]
        ),
        ["transaction_id", *metric_cols],
        *(
            when(condition, struct(lit(name).alias("finding")))
            for name, condition in zip(FINDING_TYPES, conditions, strict=True)
        ),
    ).select("transaction_id", "finding", *metric_cols)


def summarize_findings(findings_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return one row with the count of each finding type and the fraction of ledger rows delivered to the topic."""
    counts_df = findings_df.agg(
        *(count_if(col("finding") == name).alias(name) for name in FINDING_TYPES)
    )
    totals_df = counts_df.withColumn("source_rows", ledger_df.agg(count("*")).scalar())
    return totals_df.withColumn(
        "delivered_share",
        try_divide(col("source_rows") - col("missing"), "source_rows"),
    )
