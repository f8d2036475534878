"""Population-health analytics on Spark: patient cohorts, risk models and regional census indicators."""

__version__ = "0.1.0"
