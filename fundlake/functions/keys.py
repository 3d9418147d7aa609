"""Hashed surrogate keys of the star schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null part, so that a null never hashes like an empty string.
NULL_PART = "_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'.

    Ids are rendered in decimal and dates as YYYY-MM-DD, which is what a plain
    string cast gives in Spark.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART)) for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
