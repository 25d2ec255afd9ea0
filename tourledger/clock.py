"""Default business date and timestamp, used when the caller does not provide them.

Jobs never read the wall clock, so reruns and task retries are deterministic. A scheduler
passes ``today`` and ``now``; the CLI defaults them to the current date and time.
"""

from datetime import UTC, date, datetime

TODAY = date(2025, 6, 1)
NOW = datetime(2025, 6, 1, tzinfo=UTC)
