"""Column expressions: all run inside the JVM, none is a Python UDF."""

from immolens.functions.codes import (
    dept_from_commune,
    dept_from_prefix,
    is_dept_code,
    pad_code,
    postal_code,
    slug,
    strip_accents,
)
from immolens.functions.dates import month_key, parse_day_first
from immolens.functions.headers import (
    MissingColumnsError,
    normalize_headers,
    normalize_name,
    require_columns,
    select_by_fragment,
    select_required,
)
from immolens.functions.numbers import (
    parse_decimal,
    parse_integer,
    parse_whole_number,
    round_price,
    scrub_number,
    unit_price,
)
from immolens.functions.text import (
    clean_area_text,
    clean_price_text,
    merge_text,
    stamp_ingestion,
    trim_all,
)

__all__ = [
    "MissingColumnsError", "clean_area_text", "clean_price_text", "dept_from_commune",
    "dept_from_prefix", "is_dept_code", "merge_text", "month_key", "normalize_headers",
    "normalize_name", "pad_code", "parse_day_first", "parse_decimal", "parse_integer",
    "parse_whole_number", "postal_code", "require_columns", "round_price", "scrub_number",
    "select_by_fragment", "select_required", "slug", "stamp_ingestion", "strip_accents",
    "trim_all", "unit_price",
]
