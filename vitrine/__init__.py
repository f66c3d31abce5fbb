"""Marketplace impression and click analytics on Spark.

Decodes impression and click events, flattens their product lists into counted
rows, keeps running day totals per channel, product and seller, publishes a
snapshot of each changed total once a time window closes, and raises alerts for
sellers whose impressions pass a threshold.  Every operator is a
``DataFrame -> DataFrame`` function, so the same code serves batch backfills and
Structured Streaming micro-batches.
"""

from vitrine.params import Params

__all__ = ["Params"]
