"""Account-activity analytics and inactivity forecasts for a retail brokerage, on PySpark."""

__version__ = "0.1.0"
