"""Validation of incoming deliveries: data quality audits, screening and cleaned extracts."""
