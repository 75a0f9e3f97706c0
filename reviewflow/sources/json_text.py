"""What can be read from text that should be JSON objects, and what is wrong with it.

Spark's own parser says whether a line is sound.  The functions here look at
the few that aren't.  They follow standard JSON by one pattern; matched
partially, it also tells a text that was cut off from one that is broken.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\r"
_OBJECT = regex.compile(r"""(?(DEFINE)
    (?P<space>[ \t\n\r]*+)
    (?P<string>"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+")
    (?P<number>-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)
    (?P<value>(?&string)|(?&number)|true|false|null|(?&object)|(?&array))
    (?P<array>\[(?&space)(?:(?&value)(?&space)(?:,(?&space)(?&value)(?&space))*+)?+\])
    (?P<pair>(?&string)(?&space):(?&space)(?&value)(?&space))
    (?P<object>\{(?&space)(?:(?&pair)(?:,(?&space)(?&pair))*+)?+\})
    )(?&object)""", regex.VERBOSE)


def leading_objects(text: str | None) -> list[str]:
    """The complete JSON objects that stand at the start of ``text``, one directly after another."""
    text, found = (text or "").lstrip(SPACE), []
    while match := _OBJECT.match(text):
        found.append(match[0])
        text = text[match.end():].lstrip(SPACE)
    return found


def fault(text: str | None) -> str | None:
    """Why ``text`` isn't exactly one JSON object: the first reason that fits, or None if it is one."""
    text = (text or "").strip(SPACE)
    if not text:
        return "empty"
    match = _OBJECT.match(text, partial=True)
    if match is None:
        return "not an object"
    if match.partial:
        return "truncated"
    return "trailing text" if match.end() < len(text) else None


@F.pandas_udf(T.ArrayType(T.StringType()))
def objects_of(lines: pd.Series) -> pd.Series:
    return lines.map(leading_objects)


@F.pandas_udf(T.StringType())
def fault_of(lines: pd.Series) -> pd.Series:
    return lines.map(fault)
