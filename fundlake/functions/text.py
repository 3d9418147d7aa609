"""String cleaning used by the staging models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at the beginning of the text or after white space or ASCII
# punctuation other than an apostrophe, so "o'neil" stays one word while
# "ruiz-lee" and "MONEY_MARKET" split into two.
_WORD_BREAK = r"(?<=[\s\p{Punct}&&[^']])"


def title_case(col: Column | str) -> Column:
    """Trim, then upper-case the first letter of every word and lower-case the rest.

    Built from ``split``/``transform`` so it stays a JVM expression inside
    whole-stage codegen; no Python runs per row.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    parts = F.split(c, _WORD_BREAK)
    words = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(words, ""))


def upper_trim(col: Column | str) -> Column:
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def lower_trim(col: Column | str) -> Column:
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
