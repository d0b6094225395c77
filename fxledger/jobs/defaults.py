"""Default parameters of the packaged jobs; every job takes them as arguments too."""

from __future__ import annotations

from datetime import date, datetime

# Valuation time (UTC) of the books the jobs are run against.
VALUATION_TIME = datetime(2024, 3, 29, 12, 0, 0)
# A day earlier, where explanations of a day's change start.
DAY_BEFORE = datetime(2024, 3, 28, 12, 0, 0)
# Rates older than this at the valuation time are stale.
MAX_AGE_HOURS = 24
# Range of the expected quote calendar, both ends included.
CALENDAR_SINCE = date(2024, 1, 1)
CALENDAR_UNTIL = date(2024, 3, 29)
# Weekdays on which every investor should have a stored snapshot.
BACKFILL_SINCE = date(2024, 3, 18)
BACKFILL_UNTIL = date(2024, 3, 28)
# Weekday closes revalued by the end-of-day series, and the close time.
EOD_SINCE = date(2024, 3, 18)
EOD_UNTIL = date(2024, 3, 29)
# First and last of the weekday closes whose moves are replayed on today's books.
REPLAY_SINCE = date(2024, 1, 4)
REPLAY_UNTIL = date(2024, 3, 28)
# Start of the month before the valuation time in which outages are looked for.
OUTAGES_SINCE = datetime(2024, 3, 1)
# Number of newest quotes used by the recent-rates report and new lots.
RECENT_QUOTES = 3
# Size of the largest-books report.
TOP_BOOKS = 10
# Starting rates of rate paths built from daily returns; other symbols start at 1.0.
SEED_RATES = {"EUR/USD": 1.1, "USD/JPY": 110.0, "GBP/USD": 1.3}
