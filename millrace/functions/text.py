"""Column expressions for reading dirty delimited text strictly.

Every function returns a Spark ``Column`` built from built-in functions, so the
whole parse runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: what a strict trim removes at both ends
# (spaces, tabs, CR, LF and every other ASCII control character).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A run of the separators that divide whitespace-delimited log fields:
# space, tab, CR, LF, vertical tab and form feed.
WHITESPACE_RUN = "[ \\t\\r\\n\\x0B\\f]+"

BYTE_ORDER_MARK = "\ufeff"

# Patterns use \z (end of input) because $ also matches before a final line
# terminator in Java regular expressions.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"
DECIMAL_TEXT = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
SPECIAL_DOUBLE_TEXT = "^(NaN|Infinity|-Infinity)\\z"
LOCAL_DATETIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def strict_trim(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 at both ends (``trim`` keeps tabs)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def strip_bom(col: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.when(col.startswith(BYTE_ORDER_MARK), F.substring(col, 2, 2147483647)).otherwise(col)


def split_whitespace(col: Column) -> Column:
    """Split trimmed text on whitespace runs; empty text gives one empty field."""
    return F.split(col, WHITESPACE_RUN)


def split_keep_inner(col: Column, delimiter: str) -> Column:
    """Split on every ``delimiter`` after dropping trailing empty fields.

    Inner empty fields stay, so ``a,,b`` has three fields and ``a,b,,`` two.
    """
    escaped = "\\" + delimiter if delimiter in ".$^|?*+()[]{}\\" else delimiter
    stripped = F.regexp_replace(col, f"(?:{escaped})+\\z", "")
    return F.split(stripped, escaped, -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a split array, null when absent."""
    return F.get(fields, position - 1)


def is_int32_text(col: Column) -> Column:
    """True for ASCII ``[+-]?[0-9]+`` text that fits a signed 32-bit integer."""
    return F.coalesce(col.rlike(INTEGER_TEXT) & col.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(col: Column) -> Column:
    """True for a decimal number with optional sign, fraction and exponent."""
    return F.coalesce(col.rlike(DECIMAL_TEXT), F.lit(False))


def is_double_text(col: Column) -> Column:
    """A decimal number, or exactly ``NaN``, ``Infinity`` or ``-Infinity``."""
    return F.coalesce(col.rlike(DECIMAL_TEXT) | col.rlike(SPECIAL_DOUBLE_TEXT), F.lit(False))


def local_datetime(col: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` (no zone) to timestamp_ntz.

    Text of any other shape, or naming no real date-time, gives null.
    """
    return F.when(col.rlike(LOCAL_DATETIME_TEXT), col.try_cast("timestamp_ntz"))


def decoded_uri(uri: Column) -> Column:
    """A file URI with its percent escapes decoded; a plus sign stays one."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def base_name(path: Column) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def parent_directory(path: Column) -> Column:
    """The path up to, not including, its last ``/`` (empty when it has none)."""
    return F.substring(path, F.lit(1), F.length(path) - F.length(base_name(path)) - 1)


def is_hidden_name(name: Column) -> Column:
    """Hadoop's convention: names starting with ``_`` or ``.`` are hidden."""
    return name.startswith("_") | name.startswith(".")
