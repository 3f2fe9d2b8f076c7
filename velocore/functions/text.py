"""Text normalization used when comparing printed results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the characters Python's str.isspace() accepts
# (tab through carriage return, the four information separators, space,
# next line, no-break space, ogham space mark, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space).
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def normalize_line(c) -> Column:
    """Strip surrounding Unicode white space, then delete every U+0020 space.

    Inner tabs and other white space stay, so only blanks are forgiven.  The
    function is idempotent, and it makes ``'a b'`` equal to ``'ab'``.
    """
    return F.regexp_replace(strip_unicode_space(c), " ", "")
