"""Parse the raw string fields of a period block into typed values. Malformed values become null.

A ``block`` argument is anything that supports column lookup by name: a DataFrame with one block per
row, or a struct in a document's array of blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    forall,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
)

from spotgrid.functions.times import minutes_between

Block = DataFrame | Column

# Source formats for timestamps (2025-10-26T23:00Z) and resolutions (PT15M).
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\dZ\z"
RESOLUTION_PATTERN = r"\A\s*PT(\d+)M\s*\z"
# Casting to double validates numeric syntax, but also accepts NaN, Infinity, 1d and 0x1p3.
_DECIMAL_CHARS_PATTERN = r"\A[-+.0-9eE\s]++\z"


def decode_time(text: Column) -> Column:
    return when(
        text.rlike(TIMESTAMP_PATTERN),
        substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    )


def decode_resolution(text: Column) -> Column:
    """Parse a resolution into the slot length in minutes, or null if it is malformed or less than 1."""
    minutes = regexp_extract(text, RESOLUTION_PATTERN, 1).try_cast("int")
    return when(minutes >= 1, minutes)


def decode_point(point: Column) -> Column:
    position_text = point["position_text"]
    price_text = point["price_text"]
    return struct(
        position_text.try_cast("int").alias("position"),
        when(
            price_text.rlike(_DECIMAL_CHARS_PATTERN), price_text.try_cast("double")
        ).alias("price"),
    )


def decode_block_fields(block: Block) -> list[Column]:
    """Parse a raw block into ``block_start``, ``block_end``, ``minutes`` and ``points`` columns."""
    return [
        decode_time(block["start_text"]).alias("block_start"),
        decode_time(block["end_text"]).alias("block_end"),
        decode_resolution(block["resolution"]).alias("minutes"),
        transform(coalesce(block["points"], array()), decode_point).alias("points"),
    ]


def bounds_readable(block: Block) -> Column:
    return (
        block["block_start"].isNotNull()
        & block["block_end"].isNotNull()
        & block["minutes"].isNotNull()
    )


def points_readable(block: Block) -> Column:
    def is_valid_point(point: Column) -> Column:
        is_finite = point["price"].isNotNull() & (F.abs(point["price"]) < float("inf"))
        return point["position"].isNotNull() & is_finite

    return forall(block["points"], is_valid_point)


def block_validation_error(block: Block) -> Column:
    """Return the first validation error message for a decoded block, or null if it is valid."""
    return (
        when(block["block_start"].isNull(), "unreadable start")
        .when(block["block_end"].isNull(), "unreadable end")
        .when(block["minutes"].isNull(), "unreadable resolution")
        .when(~points_readable(block), "unreadable point")
    )


def slot_count(block: Block) -> Column:
    """Return the number of complete slots in a decoded block, or null if its bounds failed to parse."""
    n_slots = call_function(
        "div",
        minutes_between(block["block_start"], block["block_end"]),
        block["minutes"],
    )
    return when(n_slots < 0, 0).otherwise(n_slots)
