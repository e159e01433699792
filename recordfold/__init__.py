"""Consolidate bundles of research-grant records into one clean table using Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
