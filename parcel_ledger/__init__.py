"""Spark jobs that ingest a parcel carrier's invoices and find shipping labels that were paid for but never used."""

from datetime import date, datetime

# Default reference date for lookback windows, and default UTC timestamp for rows and exports.
# Both are fixed so that calls using them are reproducible. The CLI passes the current date and time instead.
AS_OF = date(2026, 2, 28)
RUN_TIME = datetime(2026, 2, 28, 2, 0)
