"""Sensor readings and text lines on Spark: parse, route, roll up and stream."""

__version__ = "0.1.0"
