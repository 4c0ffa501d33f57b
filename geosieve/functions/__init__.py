"""Column expressions shared by the operators. All are native Spark expressions."""

from geosieve.functions.geo import haversine_km
from geosieve.functions.ids import device_digest, is_well_formed_device_id
from geosieve.functions.numbers import decimal_places, truncate_decimals
from geosieve.functions.time import minute_of_day, week_start

__all__ = [
    "decimal_places",
    "device_digest",
    "haversine_km",
    "is_well_formed_device_id",
    "minute_of_day",
    "truncate_decimals",
    "week_start",
]
