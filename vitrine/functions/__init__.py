"""Scalar Column builders shared by the operators and models."""

from vitrine.functions.keys import SURROGATE_NULL, surrogate_key
from vitrine.functions.text import (
    blank_to_null,
    lenient_flag,
    parse_truncated_int,
    reads_true,
    strip_unicode,
    text_bool,
    whole_number,
)
from vitrine.functions.payload import is_missing, json_field

__all__ = [
    "SURROGATE_NULL", "surrogate_key", "blank_to_null", "lenient_flag",
    "parse_truncated_int", "reads_true", "strip_unicode", "text_bool", "whole_number",
     "is_missing", "json_field",
]
