"""Default parameters shared by the jobs."""

from datetime import datetime

# Default as-of time of every job that stamps or compares times.
AS_OF = datetime(2026, 6, 20, 12, 0, 0)

# Load times of the two CSV export files, in file order, when not given.
CSV_LOAD_TIMES = (datetime(2026, 3, 2, 6, 0, 0), datetime(2026, 6, 1, 6, 0, 0))
