"""Calendar arithmetic that does not depend on the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    hour,
    make_dt_interval,
    month,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from tallytree.errors import ConfigurationError
from tallytree.functions.numbers import as_column

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Default start dates of the validation and test periods.
VALIDATION_START = date(2016, 1, 1)
TEST_START = date(2017, 1, 1)


@dataclass(frozen=True)
class DateSplits:
    """Date boundaries of the train/validation/test split. Start dates are inclusive."""

    validation_start: date = VALIDATION_START
    test_start: date = TEST_START

    def __post_init__(self) -> None:
        if self.test_start < self.validation_start:
            raise ConfigurationError(
                "The test period cannot start before the validation period"
            )

    def of(self, date_col: Column | str = "date") -> Column:
        """Return the name of the split that contains the date."""
        date_col = as_column(date_col)
        return (
            when(date_col < self.validation_start, TRAIN)
            .when(date_col < self.test_start, VALIDATION)
            .when(date_col >= self.test_start, TEST)
        )


def day_of_week(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def calendar_columns(date_col: Column | str = "date") -> dict[str, Column]:
    """Derive weekday, day of month, ISO week, month and year columns from a date."""
    return {
        "day_of_week": day_of_week(date_col),
        "day_of_month": dayofmonth(date_col),
        "week_of_year": weekofyear(date_col),
        "month_of_year": month(date_col),
        "calendar_year": year(date_col),
    }


def hours_since_epoch(timestamp: Column | str) -> Column:
    """Return the number of wall-clock hours from 1970-01-01 to a TIMESTAMP_NTZ value.

    `date_trunc` would use the session time zone and shift readings taken during a DST transition.
    """
    days = unix_date(as_column(timestamp).cast("date")).cast("long")
    return days * 24 + hour(timestamp)


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert hours since the epoch to the TIMESTAMP_NTZ at the start of that hour."""
    elapsed = make_dt_interval(hours=as_column(epoch_hour).cast("int"))
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed
