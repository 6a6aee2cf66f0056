"""Fixed clock values that make job runs reproducible."""

from __future__ import annotations

import datetime as dt

# UTC clock of checked saves, defaults and single updates in job runs; stamps as 2024-02-01 08:00:00.
RUN_NOW = dt.datetime(2024, 2, 1, 0, 0, 0)

# UTC instant of the past table view.
AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)
