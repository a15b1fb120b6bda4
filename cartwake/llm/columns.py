"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def with_working_columns(
    df: DataFrame, **working_cols: Column
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Add ``working_cols`` and temporarily rename the input columns to avoid name collisions.

    Also returns ``restore(result_df, **output_cols)``, which selects the input columns under their
    original names, plus ``output_cols``.
    """
    original_names = {f"_input_{index}": name for index, name in enumerate(df.columns)}

    def restore(result_df: DataFrame, /, **output_cols: Column) -> DataFrame:
        input_cols = (
            F.col(key).alias(name)
            for key, name in original_names.items()
            if name.lower() not in output_cols
        )
        return result_df.select(
            *input_cols, *(column.alias(name) for name, column in output_cols.items())
        )

    return (
        df.select("*", *working_cols.values()).toDF(*original_names, *working_cols),
        restore,
    )


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def sanitize_utf8(col_name: str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(col_name))


def utf8_bytes(col_name: str) -> Column:
    """Cast a string column to binary, treating nulls as empty."""
    return null_to_empty(col_name).cast("binary")


def null_to_max_id(col_name: str) -> Column:
    """Cast an ID column to long, replacing nulls with :data:`MAX_ID`."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(MAX_ID))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding floating-point rounding errors."""
    return F.call_function("div", dividend, F.lit(divisor))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
