"""Mandatory data quality checks and diagnostic reports for deliveries."""
