"""Supply-planning analytics on Spark: a monthly open-demand forecast and a
day-by-day line of balance, built from DataFrame operators."""

__version__ = "0.1.0"
