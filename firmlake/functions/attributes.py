"""Change detection on the five attributes of company versions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, sha2, struct, when

from firmlake.schemas import COMPANY_ATTRIBUTES

HASH_SEPARATOR = "||"


def attributes_struct() -> Column:
    """Return the five attributes as a struct. Structs sort field by field, nulls first."""
    return struct(*COMPANY_ATTRIBUTES)


def concat_attributes() -> Column:
    """Concatenate the five attributes into a string, skipping nulls and their separators."""
    return concat_ws(
        HASH_SEPARATOR, *(col(name).cast("string") for name in COMPANY_ATTRIBUTES)
    )


def change_hash() -> Column:
    """Return the SHA-256 hash that the history stores as ``hash_chave`` for change detection.

    Nulls are skipped, so a value that shifts into an adjacent null field does not change the
    hash. Compare :func:`attributes_struct` values where that matters.
    """
    return sha2(concat_attributes(), 256)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; '' if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def changed_fields(old: Column, new: Column) -> Column:
    """List the fields that differ between two :func:`attributes_struct` values (null-safe)."""
    return matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in COMPANY_ATTRIBUTES}
    )
