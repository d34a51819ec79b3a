"""Dates as reports are asked for: a day, a month's name and a year."""

from __future__ import annotations

import datetime as dt
import re

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def named_day(text: str) -> dt.date:
    """The date of ``3-APR-2023`` or ``03-apr-2023``; anything else, and a day
    that doesn't exist, raises ``ValueError``."""
    parts = re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", text)
    if parts is None or parts[2].upper() not in MONTHS:
        raise ValueError(f"not a date like 3-APR-2023: {text!r}")
    return dt.date(int(parts[3]), MONTHS.index(parts[2].upper()) + 1, int(parts[1]))
