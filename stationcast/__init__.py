"""Supervised forecasting over keyed time-series tables, on Apache Spark."""

__version__ = "0.1.0"
"""Part of the name of every stored artifact (feature checkpoints, tuned
models), so a new release never reuses what an older one computed."""
