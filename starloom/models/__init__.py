"""Models trained on the rental history. Predictive models train only on rentals before a cutoff date."""

from datetime import date

# First day of the holdout period, unless a job overrides it.
DEFAULT_CUTOFF = date(2024, 10, 1)
