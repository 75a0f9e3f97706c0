"""Column expressions for review text and reviewer names.

The cleaning rules keep only ASCII word characters and ASCII white space.

Spark evaluates these patterns with ``java.util.regex`` and never sets its
Unicode flag, so ``\\w`` is exactly ``[a-zA-Z_0-9]``, ``\\W`` its complement
and ``\\s`` exactly the six ASCII white-space characters ``[ \\t\\n\\x0B\\f\\r]``.
The shorthand classes are used because Java matches them several times faster
than the same classes spelled out as ranges; the tests check that both
spellings give the same result on every code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning: ASCII letters, digits, underscore, and the
# six ASCII white-space characters (space, tab, line feed, vertical tab, form
# feed, carriage return).
KEEP_CLASS = "\\w\\s"
# Runs of dropped characters are removed in one replacement each.
_DROP = f"[^{KEEP_CLASS}]+"
_KEPT = f"[{KEEP_CLASS}]"
# A word is a maximal run of ASCII letters, digits and underscore.
NON_WORD_RUN = "\\W+"
_ASCII_SPACE_RUN = "\\s+"
_OUTER_ASCII_SPACE = "^\\s+|\\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(text: Column | str) -> Column:
    """Delete every character that is not an ASCII word character or white space.

    Case is kept and nothing is trimmed; NULL stays NULL.
    """
    return F.regexp_replace(_col(text), _DROP, "")


def has_kept_char(text: Column | str) -> Column:
    """True when cleaning would leave something: the text holds a kept character.

    Equivalent to ``strip_text(text) != ''`` but stops at the first kept
    character instead of rewriting the whole text; NULL for NULL.
    """
    return _col(text).rlike(_KEPT)


def normalize_name(name: Column | str) -> Column:
    """Lower-case a display name, then apply :func:`strip_text`."""
    return strip_text(F.lower(_col(name)))


def trim_ascii(text: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(text), _OUTER_ASCII_SPACE, "")


def text_key(text: Column | str) -> Column:
    """Comparison key for copied texts.

    Cleaned text, lower-cased, runs of ASCII white space folded to one space,
    outer spaces removed.
    """
    folded = F.regexp_replace(F.lower(strip_text(text)), _ASCII_SPACE_RUN, " ")
    # After folding, outer white space can only be single spaces.
    return F.trim(folded)


def words(text: Column | str) -> Column:
    """Array of lower-cased words of the cleaned text; empty strings removed."""
    parts = F.split(F.lower(strip_text(text)), NON_WORD_RUN)
    return F.filter(parts, lambda w: w != "")


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes)."""
    return F.length(_col(text))
