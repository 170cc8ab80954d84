"""PII masking. Masks are deterministic, so masked tables can still be grouped and joined."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    repeat,
    right,
    sha2,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

Mask = Callable[[Column], Column]

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def sha256(value: Column) -> Column:
    """Return the SHA-256 hex digest of ``value``, without normalizing it first."""
    return sha2(value, 256)


def mask_all_but_last(num_chars: int) -> Mask:
    """Return a mask that replaces all but the last ``num_chars`` characters with asterisks."""
    return lambda value: concat(
        repeat(lit("*"), length(value) - num_chars), right(value, lit(num_chars))
    )


def anonymize_address(address: Column) -> Column:
    """Zero the last octet of an IPv4 address. Other values are hashed because their identifying part is unknown."""
    network = concat(substring_index(address, ".", 3), lit(".0"))
    return when(address.rlike(_IPV4), network).otherwise(sha256(address))


# Masking function for each PII field.
DEFAULT_MASKS: Mapping[str, Mask] = {
    "email": sha256,
    "phone": sha256,
    "card_last_four": mask_all_but_last(4),
    "ip_address": anonymize_address,
}


def apply_masks(df: DataFrame, masks: Mapping[str, Mask] = DEFAULT_MASKS) -> DataFrame:
    """Mask every field named in ``masks``, including fields nested in structs and arrays."""

    def mask_col(value: Column, name: str, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return transform(
                value, lambda element: mask_col(element, name, data_type.elementType)
            )
        if isinstance(data_type, StructType):
            fields = (
                mask_col(value[field.name], field.name, field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
        return masks[name](value) if name in masks else value

    return df.select(
        *(
            mask_col(F.col(col.name), col.name, col.dataType).alias(col.name)
            for col in df.schema
        )
    )
