"""Measure Internet traffic shaping from probe logs using Apache Spark."""

__version__ = "0.1.0"
