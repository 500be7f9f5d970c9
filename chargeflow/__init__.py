"""chargeflow: a Spark-native batch billing engine.

A billing run takes a window of staged charge events and a logical date, resolves
accounts, validates and prices one-off charges, maintains subscriptions, expands them
against a billing calendar, quarantines and retries failures, and publishes the
items of committed runs. Every step is a DataFrame-to-DataFrame function built from
Spark built-ins; reads and writes stay at the edges (``sources``, ``plans.store``).
"""

from chargeflow.context import RunContext, SAMPLE_RUN

__all__ = ["RunContext", "SAMPLE_RUN"]
