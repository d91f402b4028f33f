"""Quayside: a bronze, silver and gold data lake for yearly import statistics, built on Spark."""

from quayside.lake import Lake
from quayside.operators.cleaning import CleaningRules

__all__ = ["CleaningRules", "Lake"]
