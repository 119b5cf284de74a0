"""Production costing and workforce reporting for food plants, on Apache Spark."""

__version__ = "0.1.0"
