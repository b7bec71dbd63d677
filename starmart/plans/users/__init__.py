"""User-level transformations: profiles, history, totals, linked accounts and samples."""
