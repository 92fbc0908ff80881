"""Text helpers built from built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split points for title case: the position after every non-letter.
_AFTER_NON_LETTER = r"(?<=\P{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter.

    All other letters are lower-cased and every other character is kept, so
    ``"o'brien-ka"`` becomes ``"O'Brien-Ka"`` and ``"english (eal)"`` becomes
    ``"English (Eal)"``.  Built-in ``initcap`` alone only splits on spaces, so
    the text is split after every non-letter, each piece is capitalised and
    the pieces are joined back.
    """
    pieces = F.split(_col(c), _AFTER_NON_LETTER, -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def base_name(c: Column | str) -> Column:
    """The file name after the last ``/`` or ``\\`` of a path."""
    return F.regexp_extract(_col(c), r"([^/\\]*)$", 1)


def year_in_name(c: Column | str) -> Column:
    """The first four-digit year starting with 2 in a file's base name, or NULL."""
    return F.regexp_extract(base_name(c), r"(2[0-9]{3})", 1).try_cast("int")


def first_int(c: Column | str) -> Column:
    """The first run of digits in the text as an int, NULL when there is none."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("int")


def tail_int(c: Column | str, n: int = 2) -> Column:
    """The number in the last ``n`` characters (``'Year 7'`` gives 7), else NULL."""
    return F.trim(F.right(_col(c), F.lit(n))).try_cast("int")
