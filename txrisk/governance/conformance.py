"""Conform records with legacy schemas to the current schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, unix_millis, upper
from pyspark.sql.types import StructType

from txrisk.operators.records import union_all
from txrisk.sources.messages import MESSAGE_KEY


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name. Missing columns get their default or null instead of failing."""
    defaults, existing_cols = defaults or {}, set(df.columns)

    def col_or_default(name: str) -> Column:
        return col(name) if name in existing_cols else lit(defaults.get(name))

    return df.select(
        *(
            col_or_default(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def conform_payments(
    full_df: DataFrame, database_df: DataFrame, short_df: DataFrame
) -> DataFrame:
    """Conform payments to the current schema and deduplicate them by ``transaction_id``.

    The entire row comes from the most complete ``shape`` available. Among short messages, the first is kept.
    """
    target_schema = full_df.drop("received_at").schema
    dfs_by_shape = {
        "full": full_df,
        "database": database_df.withColumns(
            {
                "transaction_type": upper("transaction_type"),
                "created_at": unix_millis("created_at"),
            }
        ),
        "short": short_df,
    }
    schema_with_key = StructType(
        [*target_schema, *short_df.select(*MESSAGE_KEY).schema]
    )
    candidates_df = union_all(
        conform_to_schema(df, schema_with_key).withColumns(
            {"shape": lit(shape), "preference": lit(priority)}
        )
        for priority, (shape, df) in enumerate(dfs_by_shape.items())
    )
    preferred_record = min_by(
        struct(*target_schema.names, "shape"), struct("preference", *MESSAGE_KEY)
    )
    return (
        candidates_df.groupBy("transaction_id")
        .agg(preferred_record.alias("best"))
        .select("best.*")
    )
