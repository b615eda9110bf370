"""Column expressions shared by sources, operators and plans."""
from millrace.functions.text import (
    base_name,
    field,
    is_decimal_text,
    is_double_text,
    is_hidden_name,
    is_int32_text,
    local_datetime,
    parent_directory,
    split_keep_inner,
    split_whitespace,
    strict_trim,
    strip_bom,
)

__all__ = [
     "base_name", "field",
    "is_decimal_text", "is_double_text", "is_hidden_name", "is_int32_text",
    "local_datetime", "parent_directory",
    "split_keep_inner", "split_whitespace", "strict_trim", "strip_bom",
]
