"""Data quality: violation queries (``violations``), check definitions (``checks``) and reports."""

from tierforge.quality.checks import (
    ERROR,
    PASS,
    WARN,
    AcceptedValues,
    Assertion,
    Check,
    InRanges,
    NotNull,
    Relationships,
    Unique,
    UniqueTimes,
)
from tierforge.quality.report import quality_report

__all__ = [
    "ERROR",
    "PASS",
    "WARN",
    "AcceptedValues",
    "Assertion",
    "Check",
    "InRanges",
    "NotNull",
    "Relationships",
    "Unique",
    "UniqueTimes",
    "quality_report",
]
