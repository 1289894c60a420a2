"""Daily averages, quality checks and four-day forecasts for a fleet of air sensors, on Spark."""

__version__ = "0.3.0"
