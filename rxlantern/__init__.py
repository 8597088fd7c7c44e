"""Prescriber scoring, segmentation and targeting on Spark."""

__version__ = "0.1.0"
