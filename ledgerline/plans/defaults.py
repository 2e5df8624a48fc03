"""Default parameters of the ready-made jobs in :mod:`ledgerline.plans`."""

from __future__ import annotations

import datetime as dt

SEED = 42
# Report time of status reports and as-of stamp of simulated activity.
AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
# Time of the current extracts, and of the earlier header extract.
CURRENT_EXTRACT = dt.datetime(2024, 12, 31, 18, 0, 0, tzinfo=dt.timezone.utc)
EARLIER_EXTRACT = dt.datetime(2024, 12, 5, 0, 0, 0, tzinfo=dt.timezone.utc)
# Incremental extract window used by the ready-made extract jobs.
EXTRACT_SINCE = dt.datetime(2024, 12, 5, 0, 0, 0)
EXTRACT_UNTIL = dt.datetime(2024, 12, 31, 20, 0, 0)
# Orders placed up to this wall-clock time are shipped by the bulk update job.
SHIP_CUTOFF = dt.datetime(2024, 12, 20, 0, 0, 0)
LATENESS = "2 days"
# How long an order may stay pending before it is reported.
WAIT = dt.timedelta(days=1)
# Parts into which a new stream deals its state.
STATE_PARTITIONS = 8
