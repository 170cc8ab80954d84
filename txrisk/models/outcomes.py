"""Binary classification metrics with verdicts as ground truth. A ratio is null when its denominator is zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, try_divide


def precision() -> Column:
    """Compute precision from the ``true_positives`` and ``false_positives`` columns."""
    return try_divide(
        "true_positives", col("true_positives") + col("false_positives")
    ).alias("precision")


def recall(fraud_count: Column | str) -> Column:
    """Compute recall as ``true_positives`` divided by ``fraud_count``."""
    return try_divide("true_positives", fraud_count).alias("recall")


def classification_report(
    df: DataFrame, group_cols: Sequence[str], is_flagged: Column, is_fraud: Column
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for each group of labelled rows."""
    outcome_conditions = {
        "true_positives": is_flagged & is_fraud,
        "false_positives": is_flagged & ~is_fraud,
        "true_negatives": ~is_flagged & ~is_fraud,
        "false_negatives": ~is_flagged & is_fraud,
    }
    tp, fp, tn, fn = map(col, outcome_conditions)
    confusion_counts = df.groupBy(*group_cols).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        )
    )
    return confusion_counts.select(
        "*",
        try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision(),
        recall(tp + fn),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )
