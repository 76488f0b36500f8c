"""Text field expressions: quote-aware splitting, unquoting and number parsing.

All of them are built-in JVM expressions, so they run inside Spark's generated code
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field and the comma after it, scanned from left to right: plain characters and
# whole quoted segments. A quote that never closes is a plain character. \G makes
# every match start where the previous one ended.
FIELD_AND_COMMA = r'\G((?:[^,"]++|"[^"]*+"|")*+),'

WHITE_SPACE = " \t\n\x0b\f\r"

# A decimal or exponent number, optionally signed: 12, -5, 1.5, .5, 5., 1.5350E+06.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(field: Column) -> Column:
    """Strip the outer double quotes of a quoted field and turn each doubled quote into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_split(line: Column | str) -> Column:
    """Split a CSV line into its unquoted fields; an empty line gives one empty field.

    A comma inside double quotes separates nothing. A quote that never closes
    counts as a plain character.
    """
    raw = F.regexp_extract_all(F.concat(_col(line), F.lit(",")), F.lit(FIELD_AND_COMMA), F.lit(1))
    return F.transform(raw, unquote)


def trim_space(text: Column) -> Column:
    """Strip all white space, not only blanks, from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(line: Column | str) -> Column:
    """True when the line is empty after trimming white space."""
    return _col(line).rlike(r"^\s*$")


def _finite_number(text: Column) -> Column:
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when((value != F.lit(_INF)) & (value != F.lit(-_INF)), value)


def parse_number(raw: Column | str) -> Column:
    """A trimmed, finite decimal or exponent number as a double; null when invalid."""
    return _finite_number(trim_space(_col(raw)))


def parse_amount(raw: Column | str) -> Column:
    """A formatted money amount as a double; null when it cannot be read.

    Trim; a lone '-' means unknown and reads as 0; otherwise every comma is deleted
    (so both ' 2,754,662 ' and ' 17,50,000 ' read), the rest is trimmed again and
    must be a finite number.
    """
    t = trim_space(_col(raw))
    cleaned = trim_space(F.replace(t, F.lit(","), F.lit("")))
    return F.when(t == F.lit("-"), F.lit(0.0)).otherwise(_finite_number(cleaned))
