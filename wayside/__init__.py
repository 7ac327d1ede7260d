"""Spark jobs for road traffic, truck logistics, service telemetry and 3-D models of roadside assets."""

__version__ = "0.1.0"
