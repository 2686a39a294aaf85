"""Lenient CSV field handling on a column of raw lines.

Fields split at commas outside double quotes; inside quotes a doubled quote
is one quote. Counting fields and splitting them are plain column
expressions, so a line never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType, StringType

# A field after its comma: a quoted body (doubled quotes inside) with anything up to the next comma, or plain text.
_FIELD = r',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)'
_QUOTED_BODY = r'^"([^"]*(?:""[^"]*)*)"([^,]*)$'

# Field texts that a lenient load reads as NULL (besides the empty field).
NULL_TOKENS = ["NULL", "NA", "NaN", "None"]

# Accepted date text: a calendar date, optionally with a midnight time of day.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00(\.0+)?)?$"


def raw_fields(line: Column) -> Column:
    """The fields of a CSV line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def field_text(raw: Column) -> Column:
    """The text of a field: a quoted one without its quotes and with doubled quotes as one."""
    body = F.replace(F.regexp_replace(raw, _QUOTED_BODY, "$1"), F.lit('""'), F.lit('"'))
    return F.when(raw.rlike(_QUOTED_BODY), F.concat(body, F.regexp_extract(raw, _QUOTED_BODY, 2))).otherwise(raw)


def null_tokens(text: Column) -> Column:
    """NULL for an empty field or a NULL token, the text unchanged otherwise."""
    return F.when((text == "") | text.isin(NULL_TOKENS), F.lit(None)).otherwise(text)


def exact_value(text: Column, dtype: DataType) -> Column:
    """Convert field text to ``dtype``; a value that does not convert exactly is NULL."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, DecimalType):
        typed = text.try_cast(dtype)
        wide = text.try_cast(DecimalType(38, 18))
        return F.when(typed == wide, typed)
    if isinstance(dtype, IntegralType):
        return text.try_cast(dtype)
    if isinstance(dtype, BooleanType):
        return text.try_cast(dtype)
    if isinstance(dtype, DateType):
        return F.when(text.rlike(_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    return text.try_cast(dtype)
