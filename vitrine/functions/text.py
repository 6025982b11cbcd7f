"""Text cleaning and lenient parsing of CSV cells."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
                       + "".join(chr(c) for c in range(0x2000, 0x200B))
                       + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Removes Unicode white space at both ends; inner white space and case stay."""
    return F.trim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or null when nothing remains."""
    return F.nullif(strip_unicode(c), F.lit(""))


def upper_simple(c: Column | str) -> Column:
    """Upper case, character by character; one without a single upper-case character, such as 'ß', stays."""
    text = _col(c)
    each = F.transform(F.split(text, ""), lambda x: F.when(F.length(F.upper(x)) == 1, F.upper(x)).otherwise(x))
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.array_join(each, "")).otherwise(F.upper(text))


def decimal_number(c: Column | str) -> Column:
    """Decimal text, perhaps with an exponent, as an exact number; other text, such as '12d', is null."""
    text = strip_unicode(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("decimal(38,18)"))


def parse_truncated_int(c: Column | str) -> Column:
    """Text read as a decimal number and truncated toward zero; else null."""
    return decimal_number(c).try_cast("bigint")


def lenient_flag(c: Column | str) -> Column:
    """True for '1', 'true' or 'yes' in any case; false for anything else, null included."""
    return F.coalesce(F.lower(strip_unicode(c)).isin("1", "true", "yes"), F.lit(False))


def text_bool(c: Column | str) -> Column:
    """'true' or 'false' in any case as a boolean; other text and null give null."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def reads_true(c: Column | str) -> Column:
    """Never-null flag: true only when the text reads 'true' in any case."""
    return F.coalesce(F.lower(_col(c)) == "true", F.lit(False))


def whole_number(c: Column | str) -> Column:
    """Whole-number text (optional minus sign, digits) as bigint; other text is null."""
    text = _col(c)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
