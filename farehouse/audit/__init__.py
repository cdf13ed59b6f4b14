"""Audit the refresh run logs of all installations in a single job."""
