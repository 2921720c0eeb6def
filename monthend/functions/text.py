"""Text cleaning and text rendering of report columns, all as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters U+0000 to U+001F (tab, newline and carriage return included).
CONTROL_CHARS = r"[\x00-\x1F]"


def strip_control_chars(c: Column) -> Column:
    """Delete every character from U+0000 to U+001F; U+007F, other text and NULL are kept."""
    return F.regexp_replace(c, CONTROL_CHARS, "")


def clean_strings(df: DataFrame, already_clean=("Divisions", "SBU", "served_month_year", "period")) -> DataFrame:
    """Strip control characters from every top-level string column, in one projection.

    Columns named in ``already_clean`` hold labels or formatted months built by
    the rules, never source text, and are passed through without a regex.
    """
    skip = set(already_clean)
    return df.select(
        *[
            strip_control_chars(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name not in skip
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def _render(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampNTZType):
        # From the wall-clock value itself, so the session time zone never shifts it.
        whole = F.substring(c.cast("string"), 1, 19)
        micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long") % F.lit(1_000_000)
        return F.when(micros == 0, whole).otherwise(
            F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    if isinstance(data_type, T.TimestampType):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(
            F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        )
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("True")).otherwise(F.lit("False"))
    if isinstance(data_type, T.DecimalType) and data_type.scale != 2:
        whole_digits = data_type.precision - data_type.scale
        return c.cast(T.DecimalType(min(38, whole_digits + 2), 2)).cast("string")
    return c.cast("string")


def stringify(df: DataFrame, null_text: str | None = "None") -> DataFrame:
    """Render every column as text the way the legacy workbook showed it.

    Integers become plain digits, two-place decimals keep both places,
    timestamps are ``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when the
    microseconds are not zero, and NULL becomes ``null_text``.
    """
    cols = []
    for f in df.schema.fields:
        rendered = _render(F.col(f"`{f.name}`"), f.dataType)
        if null_text is not None:
            rendered = F.coalesce(rendered, F.lit(null_text))
        cols.append(rendered.alias(f.name))
    return df.select(*cols)


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def mobile_key(c: Column) -> Column:
    """The last 11 digits of a phone number, or all its digits when fewer; NULL without digits."""
    digits = digits_only(c)
    return F.when(F.length(digits) > 0, F.right(digits, F.lit(11)))


def ci_equals(c: Column, value: str) -> Column:
    """Equality ignoring case but not white space; NULL stays NULL."""
    return F.lower(c) == F.lit(value.lower())


def ci_in(c: Column, values) -> Column:
    """Membership ignoring case but not white space; NULL stays NULL."""
    return F.lower(c).isin([v.lower() for v in values])
