"""Text cleanup as native Column expressions (no Python in the hot path).

Spark's ``trim`` removes only U+0020 and ``regexp_replace`` replaces every
match, so the labels of the sources need these narrower or wider forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), as removed by SQL TRIM of the
# source systems: U+0020, U+00A0, U+2000..U+200A and the like, not tabs.
SPACE_CLASS = r"\p{Zs}"

# What Python's str.strip removes: every character with the Unicode
# white-space property, tabs, line breaks and separators included.
WHITESPACE_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

# The same characters one by one.
WHITESPACE = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove Unicode space separators from both ends (tabs are kept)."""
    return F.regexp_replace(_col(c), rf"^{SPACE_CLASS}+|{SPACE_CLASS}+\z", "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove all Unicode white space from both ends, like ``str.strip``."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse_whitespace(c: Column | str) -> Column:
    """Trim all white space and collapse inner runs to one space."""
    inner = F.regexp_replace(_col(c), rf"{WHITESPACE_CLASS}+", " ")
    return F.regexp_replace(inner, r"^ | \z", "")


def replace_first(c: Column | str, pattern: str, replacement: str = "") -> Column:
    """Replace only the leftmost match of a Java regex ``pattern``.

    ``replacement`` is literal text. The prefix before the match is kept
    through a lazy capture group, so a single anchored replace suffices.
    """
    literal = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), rf"(?s)^(.*?)(?:{pattern})", "$1" + literal)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed run of ASCII digits,
    allowing white space around it (what Python's ``int`` accepts)."""
    return _col(c).rlike(rf"^{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*\z")


def to_integer(c: Column | str, type_name: str, what: Column | str) -> Column:
    """Strict integer parse: null stays null, a non-integer raises.

    ``what`` names the offending record in the error message.
    """
    col = _col(c)
    message = F.concat(F.lit("not an integer: "), F.coalesce(col, F.lit("")),
                       F.lit(" in "), F.coalesce(_col(what), F.lit("?")))
    return (F.when(col.isNull(), F.lit(None).cast(type_name))
            .when(is_integer_text(col), strip_whitespace(col).cast(type_name))
            .otherwise(F.raise_error(message).cast(type_name)))
