"""Analog-based launch forecasting on Spark.

Finds each new product's closest historical analogs, weights them, blends
their launch-aligned sales into a six-month launch curve and scales that curve
into monthly and 4-4-5 fiscal forecasts. Every step is a DataFrame job over
whole tables; see ``analogcast.plans`` for the runnable jobs.
"""

__version__ = "0.1.0"
