"""Text expressions: white-space trimming, accent folding, number parsing.

Everything here returns a JVM-side Column, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() removes only spaces; these patterns also remove tabs, line
# breaks and (for WS_NBSP) non-breaking spaces, like Python's str.strip().
WS = r"[\s]"
WS_NBSP = r"[\s\u00A0]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column, nbsp: bool = False) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    ws = WS_NBSP if nbsp else WS
    return F.regexp_replace(col_of(c), f"^{ws}+|{ws}+$", "")


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their ASCII base letters.

    Built by rule: every letter in U+00C0-U+024F whose canonical
    decomposition starts with an ASCII letter maps to that letter.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, ACCENT_BASE = _accent_table()


def fold_accents(c: str | Column) -> Column:
    """Replace accented Latin letters by their ASCII base letter."""
    return F.translate(col_of(c), ACCENTED, ACCENT_BASE)


def name_key(c: str | Column) -> Column:
    """Join key for place names: trimmed, upper-cased, accents removed."""
    return fold_accents(F.upper(strip_ws(c, nbsp=True)))


def integer_text(c: str | Column) -> Column:
    """Trimmed text read as a whole number; null when it is not one."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def decimal_comma_number(c: str | Column) -> Column:
    """Leading signed number written with a decimal comma.

    ``'14,7 €/m2'`` gives 14.7, ``'- 3,9 %'`` gives -3.9, ``'+ 0,0 %'`` gives
    0.0 and text without a leading number (``'n.d.'``) gives null.
    """
    t = strip_ws(c, nbsp=True)
    pattern = r"^([+-]?)\s*([0-9]+(?:[.,][0-9]+)?)"
    sign = F.regexp_extract(t, pattern, 1)
    digits = F.regexp_extract(t, pattern, 2)
    value = F.regexp_replace(digits, ",", ".").try_cast("double")
    return F.when(digits == "", F.lit(None)).when(sign == "-", -value).otherwise(value)


def json_value(text: str) -> Column:
    """The JSON value in column ``text``; null unless the whole text is one value.

    Spark's parser ignores what follows the first value, so the text is read as
    the first of two elements of a list.  The second, a checksum of the text, is
    found in its place only if the text is exactly one value.
    """
    items = F.expr(f"try_variant_get(try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']')), '$', 'array<variant>')")
    whole = F.try_variant_get(F.get(items, 1), "$", "bigint") == F.xxhash64(text)
    return F.when((F.size(items) == 2) & whole, F.get(items, 0))
