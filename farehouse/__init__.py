"""Spark pipelines that turn raw flight search and booking data into a validated data mart and reports."""

__version__ = "0.1.0"
