"""Trade-time conversion.

Producers write the trade time in several forms: float epoch seconds with
microseconds, integer epoch seconds, epoch seconds as quoted text, and
date-time text with or without a zone. The JSON field is read as a variant,
which keeps its type and its exact decimals. ``trade_time`` accepts every form:

* a number or numeric text is epoch seconds, rounded half-up to the
  microsecond through an exact decimal, and NULL outside years 1 to 9999;
* ISO-8601 date-time text (``T`` or a space, optional fraction, optional
  zone) is that instant, read as UTC when it has no zone;
* anything else is NULL.

``native_trade_time`` accepts JSON integers and ISO text, but no fractional or
quoted epoch seconds.

The range checks matter in a stream: converting an epoch beyond the range of
timestamps raises an overflow error, which would stop the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z as epoch seconds; valid
#: trade times lie in [EPOCH_SECONDS_MIN, EPOCH_SECONDS_MAX).
EPOCH_SECONDS_MIN = -62135596800
EPOCH_SECONDS_MAX = 253402300800

# ISO-8601 calendar date and time of day, separated by T or a space, with an
# optional fraction of a second and an optional zone (Z, +hh, +hhmm, +hh:mm).
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
ISO_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

#: A year, a month or a day: midnight at its start under the native reading.
ISO_DATE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?\z"

#: A number in plain or scientific notation, white space around it allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"

#: Numeric text that is cheap to read as an exact decimal. A decimal is written out
#: in full first, so a long exponent would take minutes.
SHORT_NUMBER = r"^[^eE]{1,60}([eE][+-]?[0-9]{1,2}\s*)?\z"

#: Exact epoch seconds: enough integer digits for any epoch, six for the
#: microseconds, rounded half-up.
EPOCH_DECIMAL = T.DecimalType(38, 6)

#: Integer epoch seconds that a timestamp can hold lie within plus and minus this.
TIMESTAMP_SECONDS_MAX = 9_000_000_000_000


def iso_date_time_text(text: Column) -> Column:
    """ISO-8601 date-time text as a timestamp; UTC when no zone is given.

    The zone is made explicit before the cast, so the result does not depend
    on the session time zone.
    """
    # Spark's cast needs the seconds; ISO-8601 lets hh:mm stand for hh:mm:00.
    full = F.regexp_replace(text, r"^([0-9-]{10}[T ][0-9]{2}:[0-9]{2})(?![0-9:])", "$1:00")
    zoned = F.when(full.rlike(ISO_ZONE_SUFFIX), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def epoch_seconds_time(seconds: Column) -> Column:
    """Exact decimal epoch seconds as a timestamp; NULL outside years 1 to 9999."""
    in_range = (seconds >= F.lit(EPOCH_SECONDS_MIN)) & (seconds < F.lit(EPOCH_SECONDS_MAX))
    return F.when(in_range, F.timestamp_seconds(seconds))


def numeric_text_seconds(text: Column) -> Column:
    """Numeric text as decimal epoch seconds; NULL for any other text.

    Very long numbers go through a double, which reads them at once.
    """
    exact = F.when(text.rlike(SHORT_NUMBER), text.try_cast(EPOCH_DECIMAL)).otherwise(
        text.try_cast("double").try_cast(EPOCH_DECIMAL)
    )
    return F.when(text.rlike(NUMERIC_TEXT), exact)


def variant_seconds(value: Column, kind: Column, text: Column) -> Column:
    """A JSON field as decimal epoch seconds; NULL if it is no number or numeric text.

    ``value`` is the field as a variant, ``kind`` the name of its type as
    ``schema_of_variant`` gives it, and ``text`` its text, NULL unless it is a string.
    """
    number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE")
    return F.when(number, F.try_variant_get(value, "$", "decimal(38,6)")).otherwise(
        numeric_text_seconds(text)
    )


def trade_time(seconds: Column, text: Column) -> Column:
    """The trade time in any of the forms, from ``variant_seconds`` and the field's text."""
    return F.when(seconds.isNotNull(), epoch_seconds_time(seconds)).otherwise(
        iso_date_time_text(text)
    )


def native_trade_time(value: Column, kind: Column, text: Column) -> Column:
    """The trade time where the field is a JSON integer or ISO text, else NULL.

    Takes what ``variant_seconds`` takes. Text with only a year, month or day is
    midnight UTC at its start.
    """
    seconds = F.try_variant_get(value, "$", "bigint")
    first_day = F.substring(F.lit("0000-01-01"), F.length(text) + 1, F.lit(10))
    midnight = F.concat(text, first_day, F.lit("T00:00:00Z")).try_cast("timestamp")
    in_range = (kind == "BIGINT") & (F.abs(seconds) <= TIMESTAMP_SECONDS_MAX)
    return (
        F.when(in_range, F.timestamp_seconds(seconds))
        .when(text.rlike(ISO_DATE), midnight)
        .otherwise(iso_date_time_text(text))
    )


def epoch_micros_to_seconds(ts: Column) -> Column:
    """A timestamp as exact decimal epoch seconds with six decimals."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
