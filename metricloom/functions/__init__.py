"""Column expressions shared by the jobs (all evaluated inside the JVM)."""

from metricloom.functions.text import (
    lower_trim,
    normalize_delimited,
    parse_amount,
    upper_trim,
)
from metricloom.functions.dates import (
    calendar_days,
    elapsed_days,
    is_weekend,
    month_start,
    parse_iso_date,
)
from metricloom.functions.stats import (
    normal_sf,
    student_t_sf,
    student_t_two_sided_p,
)

__all__ = [
    "lower_trim", "normalize_delimited", "parse_amount",
    "upper_trim", "calendar_days", "elapsed_days", "is_weekend", "month_start",
    "parse_iso_date", "normal_sf",
    "student_t_sf", "student_t_two_sided_p",
]
