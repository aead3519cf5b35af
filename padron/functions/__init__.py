"""Column-level helpers shared by the analyses."""

from padron.functions.columns import (
    classify,
    count_where,
    mean_where,
    period_year,
    rnd,
)

__all__ = ["classify", "count_where", "mean_where", "period_year", "rnd"]
