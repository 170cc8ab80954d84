"""Record transforms between topics and external systems, for both batch and streaming DataFrames."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    from_json,
    inline,
    lit,
    regexp_replace,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.types import DataType, StructType

from txrisk.functions.columns import to_column
from txrisk.functions.strict_json import to_json_object


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_to_json(df: DataFrame) -> Column:
    """Serialize each row as a JSON object."""
    return to_json_object(struct(*df.columns))


def except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``df`` and ``other_df``, like ``exceptAll`` but with support for map columns."""
    row = struct(*df.columns).alias("row")
    weighted_df = df.select(row, lit(1).alias("weight")).union(
        other_df.select(row, lit(-1))
    )
    net_counts = weighted_df.groupBy(sha2(to_json_object(col("row")), 256)).agg(
        first("row").alias("row"), F.sum("weight").alias("weight")
    )
    return (
        net_counts.filter("weight > 0")
        .select("row", explode(sequence(lit(1), "weight")))
        .select("row.*")
    )


def to_messages(
    df: DataFrame, key: Column | str, also: Collection[str] = ()
) -> DataFrame:
    """Serialize rows to ``key`` and JSON ``value`` for Spark's Kafka sink, passing through the columns in ``also``."""
    return df.select(
        to_column(key).cast("string").alias("key"),
        row_to_json(df).alias("value"),
        *also,
    )


def from_messages(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialize messages produced by :func:`to_messages`."""
    return messages.select(inline(array(from_json("value", schema))))


def route_topic(topic: Column, pattern: str, replacement: Column | str) -> Column:
    """Rename a topic that fully matches ``pattern``. ``replacement`` can reference groups as ``$0``, ``$1``, etc."""
    return regexp_replace(topic, lit(rf"\A(?:{pattern})\z"), lit(replacement))


def add_metadata_fields(
    df: DataFrame,
    time_field: str,
    timestamp: Column,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add the record timestamp as ``time_field``, plus a literal column for each of ``constants``."""
    return df.withColumns(
        {
            time_field: timestamp,
            **{name: lit(value) for name, value in (constants or {}).items()},
        }
    )


def rename_fields(
    df: DataFrame, renames: Mapping[str, str], exclude: Collection[str] = ()
) -> DataFrame:
    """Drop the fields in ``exclude``, then apply ``renames``."""
    return df.drop(*exclude).withColumnsRenamed(dict(renames))


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct fields into columns named ``parent_child``. A null struct yields null columns."""

    def iter_leaf_fields(
        value: Column, name: str, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaf_fields(
                    value[child.name], f"{name}{separator}{child.name}", child.dataType
                )
        else:
            yield name, value

    columns = [
        leaf
        for field in df.schema
        for leaf in iter_leaf_fields(col(f"`{field.name}`"), field.name, field.dataType)
    ]
    names = [name for name, _ in columns]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"Flattening gives more than one column named {', '.join(duplicate_names)}."
        )
    return df.select(*(value.alias(name) for name, value in columns))


def explode_cases(
    df: DataFrame, passthrough_columns: Iterable[Column | str], *cases: Column
) -> DataFrame:
    """Emit one row per non-null struct in ``cases``. Equivalent to a union, but scans ``df`` only once."""
    exploded_df = df.select(
        *passthrough_columns, explode(array(*cases)).alias("_case")
    ).filter(col("_case").isNotNull())
    return exploded_df.select("*", "_case.*").drop("_case")
