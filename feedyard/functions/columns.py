"""Column expressions used by the cleaners and reports.

Every function maps Columns to a Column built from Spark's own functions, so
the whole cleaning step stays inside whole-stage code generation and works the
same with ANSI mode on or off (every cast is a ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.feeds import SAVE_PREFIX, WIRE_TIME_FORMAT

# Abbreviated counts: digits, an optional decimal part and an optional k/K/m/M
# suffix, with spaces allowed around them.
COUNT_PATTERN = r"^ *([0-9]+)(?:\.([0-9]+))? *([kKmM]?) *$"

# Decimal numbers as text: optional sign, digits, exponent and surrounding blanks.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def blank_to_null(c: Column) -> Column:
    """``""`` becomes NULL; other texts, including ``" "``, are kept."""
    return F.nullif(c, F.lit(""))


def placeholder_to_null(c: Column, placeholder: str) -> Column:
    """An exact placeholder text becomes NULL."""
    return F.nullif(c, F.lit(placeholder))


def to_long(c: Column) -> Column:
    """Integer text to BIGINT; anything that is not a whole number gives NULL."""
    return c.try_cast("bigint")


def to_int(c: Column) -> Column:
    """Integer text to INT; text outside the 32-bit range or not whole gives NULL."""
    return c.try_cast("int")


def to_double(c: Column) -> Column:
    """Decimal text to DOUBLE; NULL for anything else, such as ``NaN`` or ``1d``."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_count(c: Column) -> Column:
    """Expands abbreviated counts such as ``25k``, ``1.5k`` or ``2M`` to BIGINT.

    The value is the number times 1, 1000 (k/K) or 1000000 (m/M), rounded down.
    The arithmetic is exact: the whole part is multiplied as an integer and the
    decimal part contributes its first three or six digits.  Text that does not
    match the pattern, and results beyond BIGINT, give NULL.
    """
    whole = F.regexp_extract(c, COUNT_PATTERN, 1).try_cast("bigint")
    fraction = F.regexp_extract(c, COUNT_PATTERN, 2)
    suffix = F.lower(F.regexp_extract(c, COUNT_PATTERN, 3))
    digits = F.when(suffix == "k", F.lit(3)).when(suffix == "m", F.lit(6)).otherwise(F.lit(0))
    factor = (F.when(suffix == "k", F.lit(1000).cast("bigint"))
              .when(suffix == "m", F.lit(1000000).cast("bigint"))
              .otherwise(F.lit(1).cast("bigint")))
    fraction_value = F.when(digits == 0, F.lit(0).cast("bigint")).otherwise(
        F.rpad(fraction, digits, F.lit("0")).try_cast("bigint"))
    return F.when(c.rlike(COUNT_PATTERN),
                  F.try_add(F.try_multiply(whole, factor), fraction_value))


def strip_text(c: Column, text: str = SAVE_PREFIX) -> Column:
    """Removes every occurrence of ``text`` (taken literally)."""
    return F.replace(c, F.lit(text), F.lit(""))


def parse_timestamp(c: Column, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """Parses wire time text as a UTC wall-clock time.

    Only the exact pattern parses (two-digit month and day, 24-hour clock);
    impossible dates and other layouts give NULL.  The zone is fixed to UTC
    in the pattern, so the result does not depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp, read on the UTC clock."""
    return F.year(F.to_utc_timestamp(ts, F.current_timezone()))


def coordinate_pair(lat: Column, lon: Column) -> Column:
    """``[latitude, longitude]`` as doubles; NULL elements are kept."""
    return F.array(to_double(lat), to_double(lon))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space, skipping NULL parts; two NULLs give ``""``."""
    return F.concat_ws(" ", first, last)


def age_group(age: Column) -> Column:
    """Age bands of the reports: below 25, below 36, below 51, and the rest.

    Under-18s fall into the first band; a NULL age gives a NULL band.
    """
    return (F.when(age < 25, F.lit("18-24"))
            .when(age < 36, F.lit("25-35"))
            .when(age < 51, F.lit("36-50"))
            .when(age.isNotNull(), F.lit("50+")))


def wire_time(c: Column, is_local: bool) -> Column:
    """Formats a date or timestamp as wire text ``MM/dd/yyyy, HH:mm:ss``.

    ``is_local`` is True for zone-less (``TIMESTAMP_NTZ`` or DATE) values, whose
    wall-clock fields are used as they are; instants are shown on the UTC clock.
    NULL stays NULL.
    """
    t = c if is_local else F.to_utc_timestamp(c, F.current_timezone())
    return F.when(c.isNotNull(), F.format_string(
        "%02d/%02d/%04d, %02d:%02d:%02d",
        F.month(t), F.dayofmonth(t), F.year(t), F.hour(t), F.minute(t), F.second(t)))


def is_whole_number(c: Column) -> Column:
    """True when the text is a whole number that fits BIGINT."""
    return c.isNotNull() & to_long(c).isNotNull()
