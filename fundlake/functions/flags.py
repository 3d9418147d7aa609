"""Rule labels and guarded arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: list[tuple[Column, str]], default: str = "Valid") -> Column:
    """Label of the first rule whose condition is true; a null condition is not a match."""
    out = None
    for cond, label in rules:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def pct_or_zero(num: Column, den: Column) -> Column:
    """num / den x 100 as a double, 0 when den is 0 or null (null num stays null)."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(
        num.cast("double") / den.cast("double") * F.lit(100.0)
    )
