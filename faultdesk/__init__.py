"""Fault-ticket analytics for a telecom network operations centre, on Apache Spark."""

__version__ = "0.1.0"
