"""Column expressions used across operators.

All helpers return ``Column`` objects made of Spark built-ins; none runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed at both ends of ids and codes: U+0000 to U+0020 (controls and space).
BLANK_CHARS = "".join(chr(code) for code in range(0x21))

NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(28, 18)
EXACT_AMOUNT = T.DecimalType(38, 18)
ROUNDED_AMOUNT = T.DecimalType(22, 2)


# The same set as SQL unicode escapes, for expressions parsed by Spark SQL.
_BLANK_ESCAPES = "".join("\\u%04x" % code for code in range(0x21))


def name_ref(name: str) -> str:
    """A column name quoted for a Spark SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_sql(ref: str) -> str:
    """SQL form of :func:`clean` over the expression ``ref``.

    Padding is mostly spaces. These are cut first, as looking up each of them in a set of characters is slow.
    """
    return f"nullif(trim(BOTH '{_BLANK_ESCAPES}' FROM trim({ref})), '')"


def clean_key_sql(ref: str) -> str:
    """As :func:`clean_sql`, faster where no control character ends the value, but longer as code.

    For one or two key columns of a large table; a projection of many such columns gets too long to be compiled.
    """
    spaces = f"trim({ref})"
    return (f"CASE WHEN {spaces} >= '!' AND substring({spaces}, -1) >= '!' THEN {spaces} "
            f"ELSE {clean_sql(ref)} END")


def clean(column: str | Column) -> Column:
    """Trim control characters and spaces at both ends; a blank result becomes null.

    Given a column name, the expression is built as one SQL expression (one call into
    the JVM instead of one per function).
    """
    if isinstance(column, str):
        return F.expr(clean_sql(name_ref(column)))
    return F.nullif(F.trim(column, F.lit(BLANK_CHARS)), F.lit(""))


def ts(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, free of any session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(NTZ)


def date_lit(value: dt.datetime | dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(value.strftime("%Y-%m-%d")).cast(T.DateType())


def day_of(column: str | Column) -> Column:
    """Midnight of the column's day, as ``timestamp_ntz`` (no time zone involved)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.to_date(col).cast(NTZ)


def is_yes(column: str) -> Column:
    """True when the trimmed flag is Y in any case; null flags are not yes."""
    return F.expr(f"coalesce(upper({clean_sql(name_ref(column))}) = 'Y', false)")


def exact_amount_sql(price: str, quantity: str) -> str:
    """SQL form of :func:`exact_amount` over two SQL expressions."""
    p = f"CAST({price} AS DECIMAL(28,18))"
    whole = f"(CASE WHEN {p} >= 0 THEN floor({p}) ELSE ceil({p}) END)"
    qty = f"CAST({quantity} AS DECIMAL(19,0))"
    whole_product = f"try_cast(CAST({whole} AS DECIMAL(11,0)) * {qty} AS DECIMAL(37,18))"
    fraction_product = f"CAST(CAST({p} - {whole} AS DECIMAL(18,18)) * {qty} AS DECIMAL(37,18))"
    # From 10^19 on the sum's type would lose the last place, so its digits are put together as text.
    digits = f"abs({fraction_product})"
    integer = f"abs(CAST({whole} AS DECIMAL(11,0)) * {qty}) + floor({digits})"
    places = f"CAST(CAST({digits} % CAST(1 AS DECIMAL(1,0)) AS DECIMAL(18,18)) * CAST(1000000000000000000 AS DECIMAL(19,0)) AS BIGINT)"
    large = (f"try_cast(concat(CASE WHEN ({p} < 0) <> ({qty} < 0) THEN '-' ELSE '' END, CAST({integer} AS STRING), '.', "
             f"lpad(CAST({places} AS STRING), 18, '0')) AS DECIMAL(38,18))")
    return f"coalesce(CAST({whole_product} + {fraction_product} AS DECIMAL(38,18)), {large})"


def exact_amount(price: str, quantity: str) -> Column:
    """``price x quantity`` exactly, as ``decimal(38,18)``.

    A plain ``decimal(28,18) * bigint`` product is typed ``decimal(38,6)`` and rounds
    the fraction before billing rounds it again. Splitting the price into its integer
    and fractional parts keeps both partial products exact: the integer part times the
    quantity is an exact integer, the fraction times the quantity fits
    ``decimal(37,18)``, and their sum is typed ``decimal(38,18)``. Only a product of 10^20
    or more, which that type can't hold, gives null.
    """
    return F.expr(exact_amount_sql(name_ref(price), name_ref(quantity)))


def round_half_up(amount: str, places_sql: str) -> Column:
    """Round column ``amount`` half away from zero to 0, 1 or 2 places (the SQL expression
    ``places_sql``; anything else counts as 2), typed ``decimal(22,2)``.

    ``round`` needs a literal scale, hence one branch per allowed scale.
    """
    a = name_ref(amount)
    return F.expr(
        f"CASE WHEN {places_sql} = 0 THEN CAST(round({a}, 0) AS DECIMAL(22,2)) "
        f"WHEN {places_sql} = 1 THEN CAST(round({a}, 1) AS DECIMAL(22,2)) "
        f"ELSE CAST(round({a}, 2) AS DECIMAL(22,2)) END"
    )


def plain_number(column: str | Column) -> Column:
    """Decimal text without exponent, trailing fractional zeros or a zero before the point.

    2.50 gives '2.5', 0.5 gives '.5', -0.5 gives '-.5', 3.000 gives '3'; integers keep
    all their digits (10 stays '10').
    """
    col = F.col(column) if isinstance(column, str) else column
    # A cast to text may write an exponent, depending on the session's settings.
    text = F.regexp_replace(F.replace(F.format_number(col, 18), F.lit(",")), r"\.?0+$", "")
    return F.regexp_replace(text, r"^(-?)0\.", "$1.")


def md5_prefix_number(text: str | Column) -> Column:
    """The first 8 hexadecimal digits of the MD5 of the UTF-8 text, as an unsigned number."""
    col = F.col(text) if isinstance(text, str) else text
    return F.conv(F.substring(F.md5(col.cast("binary")), 1, 8), 16, 10).cast("bigint")


ERROR_TYPE = T.ArrayType(
    T.StructType([T.StructField("code", T.StringType()), T.StructField("message", T.StringType())])
)


def _parts_sql(parts: list[str]) -> str:
    return ", ".join(f"coalesce(CAST({p} AS STRING), '\u2400')" for p in parts)


def name_uuid_sql(*parts: str) -> Column:
    """A UUID-formatted id from the SHA-256 of the delimited SQL ``parts`` (nulls spelled out)."""
    d = f"sha2(concat_ws('|', {_parts_sql(list(parts))}), 256)"
    return F.expr(
        f"concat_ws('-', substring({d}, 1, 8), substring({d}, 9, 4), substring({d}, 13, 4), "
        f"substring({d}, 17, 4), substring({d}, 21, 12))"
    )


def hashed_id_sql(prefix: str, *parts: str) -> Column:
    """``prefix`` followed by 32 hex digits of the SHA-256 of the delimited SQL ``parts``."""
    return F.expr(f"concat({sql_text(prefix)}, substring(sha2(concat_ws('|', {_parts_sql(list(parts))}), 256), 1, 32))")
