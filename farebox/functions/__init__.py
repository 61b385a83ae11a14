"""Column expressions shared by the analyses (all JVM-side, codegen-friendly)."""

from farebox.functions.expressions import (
    beyond_cents,
    card_flag,
    day_of_week,
    distance_band,
    hour_of_day,
    hour_start,
    money_mean,
    money_sum,
    pickup_date,
    seconds_between,
    to_cents,
    whole_sum,
)
