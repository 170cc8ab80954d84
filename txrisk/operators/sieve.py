"""Bloom-style prefiltering for joins in which few rows are expected to match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from txrisk.operators.sizing import estimate_task_count

# Packed into 64-bit words, this caps the broadcast at 262,144 rows regardless of table size.
_FILTER_BITS = 2**24


def prefilter_by_keys(
    facts: DataFrame, keep_condition: Column, **tables_by_key: DataFrame
) -> DataFrame:
    """Keep ``facts`` that satisfy ``keep_condition`` or may match a table, each passed under its key column's name.

    Keys are tested against a bitset of their hashes, so false positives are possible and an exact join must follow.
    Filtering is skipped if ``facts`` fits in one task.
    """
    if estimate_task_count(facts) == 1:
        return facts
    df = facts
    for key, table in tables_by_key.items():
        bit_index = pmod(
            xxhash64(col(key).try_cast(facts.schema[key].dataType)), _FILTER_BITS
        ).cast("int")
        word_index = shiftright(bit_index, 6)
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
        bitset_df = table.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias(f"_bits_{key}")
        )
        df = df.withColumn("_word", word_index).join(
            broadcast(bitset_df), "_word", "left"
        )
        keep_condition |= col(f"_bits_{key}").bitwiseAND(mask) != 0
    return df.filter(keep_condition).select(*facts.columns)
