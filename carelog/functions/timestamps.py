"""Wall-clock times typed in many formats.

Parsing is a set of anchored regular expressions evaluated on the JVM; the
matched fields are assembled with ``try_make_timestamp_ntz``, so impossible
dates become null instead of failing the job, and no session time zone is
involved at any step.

Accepted forms (after trimming):

* ``yyyy-MM-dd`` alone (midnight), or followed by a space or ``T`` and
  ``H:mm``, ``H:mm:ss`` or ``H:mm:ss.fraction`` (kept to microseconds),
  optionally ending in a zone offset that is dropped without shifting the time;
* ``yyyy/M/d H:mm[:ss]``;
* ``M/d/yyyy H:mm[:ss]``, month first; read day first (``d/M/yyyy``) only when
  the first number exceeds 12;
* ``M/d/yyyy h:mm[:ss] AM|PM`` (any case);
* ``M/d/yyyy`` alone (midnight).

Everything else is null: spreadsheet serial numbers, two-digit years, words,
empty text and impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelog.functions.cells import trimmed

ISO_FORM = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
            r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?"
            r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")
YEAR_FIRST_FORM = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
SLASH_FORM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
TWELVE_HOUR_FORM = (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})"
                    r"(?::([0-9]{2}))?\s*([AaPp][Mm])$")
SLASH_DATE_FORM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _int(text: Column, pattern: str, idx: int) -> Column:
    return F.nullif(_group(text, pattern, idx), F.lit("")).cast("int")


def _fields(text: Column):
    """(matched, year, month, day, hour, minute, second, micros) per form."""
    forms = []

    # ISO dash form, optional time, fraction and offset.
    micros = F.rpad(F.coalesce(F.nullif(_group(text, ISO_FORM, 7), F.lit("")), F.lit("0")), 6, "0")
    forms.append((text.rlike(ISO_FORM),
                  _int(text, ISO_FORM, 1), _int(text, ISO_FORM, 2), _int(text, ISO_FORM, 3),
                  F.coalesce(_int(text, ISO_FORM, 4), F.lit(0)),
                  F.coalesce(_int(text, ISO_FORM, 5), F.lit(0)),
                  F.coalesce(_int(text, ISO_FORM, 6), F.lit(0)),
                  F.substring(micros, 1, 6).cast("int")))

    # Year first with slashes.
    forms.append((text.rlike(YEAR_FIRST_FORM),
                  _int(text, YEAR_FIRST_FORM, 1), _int(text, YEAR_FIRST_FORM, 2),
                  _int(text, YEAR_FIRST_FORM, 3), _int(text, YEAR_FIRST_FORM, 4),
                  _int(text, YEAR_FIRST_FORM, 5),
                  F.coalesce(_int(text, YEAR_FIRST_FORM, 6), F.lit(0)), F.lit(0)))

    # Month first, or day first when the first number cannot be a month.
    first, second = _int(text, SLASH_FORM, 1), _int(text, SLASH_FORM, 2)
    day_first = first > 12
    forms.append((text.rlike(SLASH_FORM),
                  _int(text, SLASH_FORM, 3),
                  F.when(day_first, second).otherwise(first),
                  F.when(day_first, first).otherwise(second),
                  _int(text, SLASH_FORM, 4), _int(text, SLASH_FORM, 5),
                  F.coalesce(_int(text, SLASH_FORM, 6), F.lit(0)), F.lit(0)))

    # Twelve-hour clock, month first; 12 AM is midnight, 12 PM is noon.
    hour12 = _int(text, TWELVE_HOUR_FORM, 4)
    is_pm = F.upper(_group(text, TWELVE_HOUR_FORM, 7)) == "PM"
    hour24 = F.when((hour12 < 1) | (hour12 > 12), F.lit(None).cast("int")) \
        .otherwise((hour12 % 12) + F.when(is_pm, 12).otherwise(0))
    forms.append((text.rlike(TWELVE_HOUR_FORM),
                  _int(text, TWELVE_HOUR_FORM, 3), _int(text, TWELVE_HOUR_FORM, 1),
                  _int(text, TWELVE_HOUR_FORM, 2), hour24, _int(text, TWELVE_HOUR_FORM, 5),
                  F.coalesce(_int(text, TWELVE_HOUR_FORM, 6), F.lit(0)), F.lit(0)))

    # Month-first date alone.
    forms.append((text.rlike(SLASH_DATE_FORM),
                  _int(text, SLASH_DATE_FORM, 3), _int(text, SLASH_DATE_FORM, 1),
                  _int(text, SLASH_DATE_FORM, 2), F.lit(0), F.lit(0), F.lit(0), F.lit(0)))
    return forms


def _assemble(year, month, day, hour, minute, second, micros) -> Column:
    seconds = (second.cast("decimal(16,6)") + micros.cast("decimal(16,6)") / F.lit(1000000)) \
        .cast("decimal(16,6)")
    in_range = (hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59))
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def wall_clock_time(col: Column | str) -> Column:
    """Parse typed text into a ``TIMESTAMP_NTZ``; null when no accepted form fits."""
    text = trimmed(col)
    result = None
    for matched, *fields in _fields(text):
        branch = _assemble(*fields)
        result = F.when(matched, branch) if result is None else result.when(matched, branch)
    return result
