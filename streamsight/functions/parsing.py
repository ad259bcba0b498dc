"""Column expressions that turn raw text into typed fields.

All of them are built-in Spark expressions, so parsing runs inside whole-stage
code generation next to the scan.  Nothing here throws on bad input: invalid
text becomes null, and the ingest jobs decide whether to drop or fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace allowed around a number: space, tab, carriage return, line feed.
NUMBER_PATTERN = r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$"
NUMBER_PADDING = " \t\r\n"

# Access-log time layout day/month/year:hour:minute:second, numeric fields,
# zero padding optional.
LOG_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"

# Largest epoch second of year 9999 (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECOND = 253402300799


def split_fields(text: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields (also trailing ones)."""
    pattern = "\\" + sep if sep in ".|()[]{}^$*+?\\" else sep
    return F.split(F.col(text) if isinstance(text, str) else text, pattern, -1)


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name``, evaluated a single time per row.

    The optimizer copies a plain column's expression into every filter and column that uses it,
    which makes a split or a pattern match run many times; it leaves a generated column alone.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, or null when the line is shorter."""
    return F.get(fields, i)


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Optional sign and digits, optionally padded with whitespace; null if not a number or out of range."""
    trimmed = F.trim(text, F.lit(NUMBER_PADDING)) if hasattr(F, "trim") else text
    return F.when(text.rlike(NUMBER_PATTERN), trimmed.try_cast(type_name))


def epoch_to_time(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null outside years 1970-9999."""
    in_range = (seconds >= 0) & (seconds <= F.lit(MAX_EPOCH_SECOND))
    return F.when(in_range, F.timestamp_seconds(seconds))


def parse_log_time(text: Column, tz: str = "UTC") -> Column:
    """Read ``d/M/yyyy:H:m:s`` in zone ``tz``; null unless it is a real date and time."""
    def stamp(part: Column) -> Column:
        day, month, year, hour, minute = (part[i].try_cast("int") for i in range(5))
        return F.try_make_timestamp(year, month, day, hour, minute, part[5].try_cast("decimal(16,6)"), F.lit(tz))

    # The transformed array has one element, the six numbers, so the text is split once.
    parts = F.array(F.split(text, "[/:]"))
    return F.when(text.rlike(LOG_TIME_PATTERN), F.transform(parts, stamp)[0])
