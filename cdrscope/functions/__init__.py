"""Column expressions over delivered call-record text.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from Spark's own functions, so they stay inside whole-stage code generation
and never leave the JVM.
"""

from cdrscope.functions.geo import haversine_metres, planar_distance
from cdrscope.functions.text import (
    decimal_text_ok,
    parse_coordinate,
    parse_plain_decimal,
    parse_price_band,
)
from cdrscope.functions.time import (
    EVENT_TIME_FORMAT,
    epoch_seconds,
    event_date,
    iso_weekday,
    iso_week,
    iso_week_year,
    parse_event_time,
    week_fields,
)

__all__ = [
    "EVENT_TIME_FORMAT",
    "decimal_text_ok",
    "epoch_seconds",
    "event_date",
    "haversine_metres",
    "iso_week",
    "iso_week_year",
    "iso_weekday",
    "parse_coordinate",
    "parse_event_time",
    "parse_plain_decimal",
    "parse_price_band",
    "planar_distance",
    "week_fields",
]
