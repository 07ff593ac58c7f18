"""Defaults of the command line."""

import datetime as dt

from pricelens.__main__ import arguments


def test_reporting_date_is_today_unless_given():
    build = ["build", "--data", "in", "--out", "out"]
    before = dt.datetime.now(dt.timezone.utc).date()
    assert abs((arguments(build).as_of - before).days) <= 1
    assert arguments([*build, "--as-of", "2025-10-26"]).as_of == dt.date(2025, 10, 26)
