"""Text cleaning expressions shared by every rule.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage
codegen on the executors; nothing here is evaluated in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding whitespace, in code-point order: TAB, LF, VT,
# FF, CR, the file/group/record/unit separators, space, NEL, no-break space,
# Ogham space mark, the spaces U+2000..U+200A, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Missing becomes '' and surrounding Unicode whitespace is removed.

    Most cells begin and end with a printable ASCII character and are left alone, as
    ``btrim`` with a character set looks at every character of a cell.
    """
    text = F.coalesce(as_col(c), F.lit(""))
    # Texts are ordered by their bytes, so their first one decides.
    is_bare = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_bare, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or only whitespace."""
    return strip_text(c) == F.lit("")


def null_as_empty(c: str | Column) -> Column:
    return F.coalesce(as_col(c), F.lit(""))
