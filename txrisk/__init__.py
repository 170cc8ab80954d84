"""Transaction risk analytics on PySpark: fraud scoring, alerting and supporting data pipelines."""

__version__ = "0.1.0"
