"""Column expressions: stage lookups, date arithmetic and text parsing.

Every function here returns a ``Column`` built from Spark's built-in functions,
so the expressions stay inside whole-stage code generation.
"""

from pipecast.functions.dates import (
    fiscal_quarter_index,
    fiscal_quarter_number,
    fiscal_year,
    month_start,
    parse_day_month_year,
    quarter_start_from_index,
    snapshot_day,
    utc_date,
    week_monday,
)
from pipecast.functions.stages import (
    canonical_stage,
    default_days,
    is_closed,
    is_known_stage,
    stage_probability,
    status_of,
)

__all__ = [
    "canonical_stage",
    "default_days",
    "fiscal_quarter_index",
    "fiscal_quarter_number",
    "fiscal_year",
    "is_closed",
    "is_known_stage",
    "month_start",
    "parse_day_month_year",
    "quarter_start_from_index",
    "snapshot_day",
    "stage_probability",
    "status_of",
    "utc_date",
    "week_monday",
]
