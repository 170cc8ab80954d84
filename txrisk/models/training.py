"""Train and apply a fraud classifier using the feature table and investigator verdicts."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from txrisk.functions.clock import timestamp_literal
from txrisk.functions.numbers import finite_or_null
from txrisk.functions.tiers import first_match
from txrisk.operators.sizing import shuffled
from txrisk.storage.scratch import cached

_NON_FEATURE_COLUMNS = ("transaction_id", "user_id", "event_time", "split", "label")

# Lower than any real value, so a tree split can isolate missing values.
_MISSING_VALUE_SENTINEL = -1e18

_ROWS_PER_TRAINING_TASK = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 24
    depth: int = 6
    bins: int = 32
    min_leaf_rows: int = 3
    seed: int = 7


def with_label_and_split(
    features: DataFrame, verdicts: DataFrame, test_from: str
) -> DataFrame:
    """Add ``label`` and ``split``. The split is time-based because a model scores payments newer than its training data."""
    split = first_match(
        [
            (col("label").isNull(), "unlabelled"),
            (col("event_time") < timestamp_literal(test_from), "train"),
        ],
        "test",
    )
    labels = verdicts.select("transaction_id", col("is_fraud").alias("label"))
    features, labels = (
        shuffled(df, "transaction_id", like=features) for df in (features, labels)
    )
    return features.join(labels, "transaction_id", "left").withColumn("split", split)


def train_model(
    examples: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit a random forest on the ``train`` split, or a constant model of the fraud rate if either class is missing."""
    feature_cols = examples.drop(*_NON_FEATURE_COLUMNS).columns
    train_df = _cast_features_to_numeric(
        examples.filter(col("split") == "train")
    ).withColumn("label", col("label").cast("double"))
    row_count, fraud_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if fraud_count in (0, row_count):
        fraud_rate = fraud_count / row_count if row_count else 0.0
        constant_predictor = SQLTransformer(
            statement=f"SELECT *, double({fraud_rate}) AS fraud_probability FROM __THIS__"
        )
        return PipelineModel([constant_predictor])

    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    # Sampling depends on row position, so partition and sort deterministically to make training reproducible.
    num_partitions = max(row_count // _ROWS_PER_TRAINING_TASK, 8)
    with cached(
        train_df.repartition(num_partitions, "transaction_id").sortWithinPartitions(
            "transaction_id"
        )
    ) as partitioned_df:
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=feature_cols, outputCol="features"),
                classifier,
            ]
        ).fit(partitioned_df)
    # Drop the training summary: it references the session, which is not serializable once it has observed a metric.
    model.stages[-1]._java_obj.setSummary(
        examples.sparkSession._jvm.scala.Option.empty()
    )
    return model


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score the feature table and return its non-feature columns with ``fraud_probability``."""
    scored = model.transform(_cast_features_to_numeric(features))
    if "fraud_probability" not in scored.columns:
        scored = scored.withColumn(
            "fraud_probability", vector_to_array("probability")[1]
        )
    return scored.select(
        *(name for name in _NON_FEATURE_COLUMNS if name in features.columns),
        "fraud_probability",
    )


def _cast_features_to_numeric(features: DataFrame) -> DataFrame:
    feature_cols = features.drop(*_NON_FEATURE_COLUMNS).columns
    numeric_exprs = {
        name: coalesce(
            finite_or_null(col(name).cast("double")), lit(_MISSING_VALUE_SENTINEL)
        )
        for name in feature_cols
    }
    return features.withColumns(numeric_exprs)
