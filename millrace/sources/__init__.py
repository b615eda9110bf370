"""Line and file sources and the parsing rules of each feed."""

from millrace.sources.files import read_small_files, read_whole_files
from millrace.sources.lines import (
    LINE_COLUMNS,
    LINE_TABLES,
    read_landed_lines,
    read_lines,
    read_table,
    read_text_lines,
    table_path,
)
from millrace.sources.rules import (
    PARSERS,
    invalid_rows,
    parse_access,
    parse_amount,
    parse_flow,
    parse_shop,
    products_of,
    sales_of,
    valid_access,
    valid_amount,
    valid_flow,
    valid_rows,
    valid_shop,
)

__all__ = [
    "LINE_COLUMNS", "LINE_TABLES", "PARSERS", "invalid_rows", "parse_access",
    "parse_amount", "parse_flow", "parse_shop", "products_of", "read_landed_lines",
    "read_lines", "read_small_files", "read_table", "read_text_lines",
    "read_whole_files", "sales_of", "table_path", "valid_access", "valid_amount",
    "valid_flow", "valid_rows", "valid_shop",
]
