"""The star schema: dimensions, facts, quality checks, yearly reports and the job that runs them."""
