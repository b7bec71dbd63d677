"""Star-schema warehouse and analytics for game usage and subscription extracts, on PySpark."""

__version__ = "0.1.0"
