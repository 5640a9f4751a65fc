"""Text cleaning for questions and model responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))
CODE_FENCE = "```"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; by default ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalise_text(text: Column) -> Column:
    """Collapse and trim whitespace, then lowercase using locale-independent rules."""
    collapsed = F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))
    return F.collate(F.lower(F.collate(collapsed, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )


def strip_code_fence(response: Column) -> Column:
    """Extract the first Markdown code block without its ``sql`` tag, falling back to the whole response."""
    block = F.get(F.split(response, CODE_FENCE, 3), 1)
    return strip_whitespace(
        F.coalesce(F.regexp_replace(block, r"\A(?i)sql", ""), response)
    )
