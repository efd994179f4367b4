"""Build a validated star schema from a feed of numbered JSON documents using Spark."""

__version__ = "0.1.0"
