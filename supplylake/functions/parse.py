"""Typing rules for text extracts, as JVM-side column expressions.

Every rule is lenient in the way the lake's jobs need: text that does not
match the rule becomes NULL instead of failing the job, with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and digits, optionally followed by a fraction that
# is dropped ('12.7' -> 12), surrounded by optional white space.
INT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
# A date: the leading yyyy-MM-dd, alone or followed by a space or 'T' and more.
DATE_PATTERN = r"(?s)^\s*(\d{4}-\d{2}-\d{2})([ T].*)?$"
# A UTC timestamp: yyyy-MM-dd, 'T' or space, HH:mm:ss, then 'Z' or '+00:00'.
TIMESTAMP_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(Z|\+00:00)\s*$"
# A decimal number with '.' as the separator and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding spaces and turn empty text into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_code(c: Column | str) -> Column:
    """Cleansed text, upper-cased, for codes and identifiers."""
    return F.upper(clean_text(c))


def parse_int(c: Column | str) -> Column:
    """Text to int by INT_PATTERN; anything else or out of range is NULL."""
    digits = F.regexp_extract(_col(c), INT_PATTERN, 1)
    return digits.try_cast("int")


def parse_long(c: Column | str) -> Column:
    """The integer rule with a 64-bit range."""
    digits = F.regexp_extract(_col(c), INT_PATTERN, 1)
    return digits.try_cast("bigint")


def parse_date(c: Column | str) -> Column:
    """Text to date by DATE_PATTERN; impossible dates are NULL."""
    day = F.regexp_extract(_col(c), DATE_PATTERN, 1)
    return day.try_cast("date")


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 UTC text to a timestamp; impossible or other text is NULL."""
    col = _col(c)
    day = F.regexp_extract(col, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(col, TIMESTAMP_PATTERN, 2)
    return F.when(day != "", F.concat(day, F.lit("T"), clock, F.lit("Z"))).try_cast("timestamp")


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a '.'-separated number, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def int_text_is_bad(c: Column | str) -> Column:
    """True for non-NULL text that the integer rule rejects."""
    return _col(c).isNotNull() & parse_int(c).isNull()


def date_text_is_bad(c: Column | str) -> Column:
    """True for non-NULL text that the date rule rejects."""
    return _col(c).isNotNull() & parse_date(c).isNull()


# The same typing rules as DuckDB SQL expressions, used by the reference SQL
# that states what a job returns independently of Spark.


def int_sql(text: str, sql_type: str = "INTEGER") -> str:
    """SQL form of ``parse_int`` (``BIGINT`` for ``parse_long``)."""
    return f"TRY_CAST(NULLIF(regexp_extract({text}, '{INT_PATTERN}', 1), '') AS {sql_type})"


def date_sql(text: str) -> str:
    """SQL form of ``parse_date``."""
    return f"TRY_CAST(NULLIF(regexp_extract({text}, '{DATE_PATTERN}', 1), '') AS DATE)"


def utc_timestamp_sql(text: str) -> str:
    """SQL form of ``parse_utc_timestamp``, a timestamp without zone holding UTC."""
    day = f"regexp_extract({text}, '{TIMESTAMP_PATTERN}', 1)"
    clock = f"regexp_extract({text}, '{TIMESTAMP_PATTERN}', 2)"
    return f"TRY_CAST(NULLIF({day}, '') || ' ' || {clock} AS TIMESTAMP)"


def decimal_sql(text: str) -> str:
    """SQL form of ``parse_decimal``."""
    return f"CASE WHEN regexp_full_match(trim({text}), '{DECIMAL_PATTERN}') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


def clean_text_sql(text: str) -> str:
    """SQL form of ``clean_text``."""
    return f"NULLIF(trim({text}), '')"


def clean_code_sql(text: str) -> str:
    """SQL form of ``clean_code``."""
    return f"upper(NULLIF(trim({text}), ''))"


def utc_sql(ts: str) -> str:
    """A zoned timestamp column as a timestamp without zone holding UTC."""
    return f"({ts} AT TIME ZONE 'UTC')"
