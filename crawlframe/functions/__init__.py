"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they stay inside the
JVM and take part in whole-stage code generation.
"""

from crawlframe.functions.columns import (
    EMPTY_MD5,
    compact_json_object,
    fill_page,
    host_of,
    is_blank,
    json_path,
    json_string,
    plain_number_text,
    python_text,
    variant_member,
)

__all__ = [
    "EMPTY_MD5", "compact_json_object", "fill_page", "host_of", "is_blank", "json_path",
    "json_string", "plain_number_text", "python_text", "variant_member",
]
