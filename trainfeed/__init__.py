"""Training batches and transfer learning for tables of labelled images, on Spark."""

__version__ = "0.1.0"
