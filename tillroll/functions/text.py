"""Text expressions: whitespace stripping and title case, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators U+001C-U+001F,
# space, next line U+0085, no-break space U+00A0, ogham space mark U+1680,
# the spaces U+2000-U+200A, line and paragraph separators U+2028 and U+2029,
# narrow no-break space U+202F, medium mathematical space U+205F and
# ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# A run of cased letters, or a run of anything else.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{Lt}"
_WORD_PIECES = rf"([{_CASED}]+|[^{_CASED}]+)"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace; inner text and nulls unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case every cased letter that follows a non-letter, lower-case the rest.

    Digits, apostrophes, hyphens and spaces all start a new word, so ``T-LIGHT``
    becomes ``T-Light`` and ``KID'S 3d`` becomes ``Kid'S 3D`` (unlike ``initcap``,
    which only splits on spaces). The text is split into runs of cased letters and
    runs of other characters; each run keeps its first character upper-cased and
    the rest lower-cased, which leaves non-letters unchanged.
    """
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.regexp_extract_all(c, F.lit(_WORD_PIECES), 1)
    fixed = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))
