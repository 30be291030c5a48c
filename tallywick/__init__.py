"""Product analytics and online experiments over feed and messenger logs, on Spark."""

__version__ = "0.1.0"
