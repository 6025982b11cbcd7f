"""Reading fields of JSON payloads held as text or Variant."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def json_field(variant: Column | str, path: str, type_name: str = "string") -> Column:
    """Value at a JSON path cast to a type; a missing key, JSON null or bad cast is null."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.try_variant_get(v, f"$.{path}", type_name)


def is_missing(variant: Column | str, path: str, blank_counts: bool = False) -> Column:
    """True when the key is absent or JSON null (and, optionally, when it is '')."""
    value = json_field(variant, path, "string")
    missing = value.isNull()
    if blank_counts:
        missing = missing | (value == "")
    return missing


#: Options of ``to_json`` that keep null fields and all six digits of a timestamp's seconds.
JSON_EXACT = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
