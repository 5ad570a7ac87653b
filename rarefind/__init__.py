"""Find rare events, such as fraud, in large labelled tables with PySpark."""

__version__ = "0.2.0"
