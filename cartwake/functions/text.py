"""String expressions for parsing comma-separated lists and formatting output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(text: Column | str) -> Column:
    """Split on commas and drop empty elements, without trimming or deduplicating."""
    return F.array_remove(F.split(text, ","), "")


def format_percent(ratio: Column, pattern: str = "0.00%") -> Column:
    """Format a ratio as a percentage with half-even rounding: 1/32 gives ``3.12%``."""
    return F.call_function("format_number", ratio, F.lit(pattern))


def concat_as_strings(separator: str, *parts: Column | str) -> Column:
    """Cast columns of any type to strings and concatenate them with ``separator``."""
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    return F.concat_ws(separator, *(column.cast("string") for column in columns))


def counts_to_json(entries: Column | str, label_field: str, count_field: str) -> Column:
    """Serialize an array of structs to compact JSON, one key per object: ``[{"1":3},{"2":2}]``."""
    return F.to_json(
        F.transform(
            entries, lambda entry: F.create_map(entry[label_field], entry[count_field])
        )
    )
