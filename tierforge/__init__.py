"""Validated bronze, silver and gold tables for weather and country data, built on Spark."""

__version__ = "0.1.0"
