"""Features parsed from the free-form fields of a business profile.

Numeric features default to 0 for missing or malformed input, so they are never null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    split,
    trim,
)

# Keys of the attributes and hours maps, and the string value of an enabled attribute.
PRICE_KEY = "RestaurantsPriceRange2"
PARKING_KEY = "BusinessParking"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
TRUE_TEXT = "True"

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+) *\z"
_OPENING_HOURS_PATTERN = r"\A([0-9]{1,2}):[0-9]{1,2}-([0-9]{1,2}):[0-9]{1,2}\z"


def price_range(attributes: Column, key: str = PRICE_KEY) -> Column:
    """Parse the price range attribute as an integer."""
    return coalesce(
        regexp_extract(attributes[key], _INTEGER_PATTERN, 1).try_cast("int"), lit(0)
    )


def has_attribute(attributes: Column, key: str) -> Column:
    """Check whether the attribute is exactly the string ``True`` (case-sensitive)."""
    return attributes[key].eqNullSafe(TRUE_TEXT)


def parking_options(attributes: Column, key: str = PARKING_KEY) -> Column:
    """Count the enabled options in a string such as ``{'lot': True, 'street': False}``."""
    return coalesce(regexp_count(attributes[key], lit(TRUE_TEXT)), lit(0))


def category_count(categories: Column) -> Column:
    """Count the comma-separated entries, including empty and duplicate ones."""
    return coalesce(array_size(split(categories, ",")), lit(0))


def category_names(categories: Column) -> Column:
    """Return the distinct, trimmed, non-empty category names, or null for null input."""
    return array_remove(array_distinct(split(trim(categories), " *, *")), "")


def open_hours(opening_times: Column) -> Column:
    """Return closing hour minus opening hour, modulo 24, for a string such as ``18:30-2:0``."""
    open_hour, close_hour = (
        regexp_extract(opening_times, _OPENING_HOURS_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return coalesce(pmod(close_hour - open_hour, lit(24)), lit(0))


def weekly_hours(hours: Column) -> Column:
    """Sum the opening hours over all seven days of the week."""
    days = array(*[lit(day) for day in WEEKDAYS])
    return aggregate(days, lit(0), lambda total, day: total + open_hours(hours[day]))
