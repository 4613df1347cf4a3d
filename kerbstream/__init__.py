"""Event analytics on PySpark for road traffic, call, order, login and text feeds."""

__version__ = "0.1.0"
