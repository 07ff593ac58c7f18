"""Default parameters of the reporting jobs."""

from datetime import date, datetime, timezone


def today() -> date:
    """Today in UTC, the calendar that scrape days follow."""
    return datetime.now(timezone.utc).date()


# Market the single-market reports run for unless told otherwise.
DEFAULT_MARKET = "Alderia"
# Reporting date of the trailing-horizon and latest-day reports.
REPORT_DATE = date(2025, 10, 26)
# Date of the point-in-time price snapshot.
SNAPSHOT_DATE = date(2025, 6, 30)
# Last day that price estimates learn from.
LEARNING_END = date(2025, 8, 31)
# Moment the source freshness check is evaluated at.
FRESHNESS_AS_OF = datetime(2025, 11, 12, 12, 0, 0, tzinfo=timezone.utc)
# Freshness thresholds, in days: warn above the first, error above the second.
FRESHNESS_WARN_DAYS = 7
FRESHNESS_ERROR_DAYS = 14
# Days before the reporting date that the trailing price reports cover.
TRAILING_DAYS = 56
# Trailing coverage horizons, in weeks ("2, 4 and 6 months").
HORIZON_WEEKS = (8, 16, 24)
