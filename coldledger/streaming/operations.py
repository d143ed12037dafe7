"""Streaming jobs for ERP changes and warehouse scans. All handle late and out-of-order data."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from coldledger.incremental.cycles import merge_cycles
from coldledger.incremental.orders import merge_orders
from coldledger.incremental.outlets import merge_history
from coldledger.storage.batches import BatchStore
from coldledger.streaming.arrivals import Arrivals, start_stream


def live_orders(
    arrivals: Arrivals, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges order CDC events into the live orders table."""
    return start_stream(arrivals, store, merge_orders, interval)


def outlet_history(
    arrivals: Arrivals, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates outlet validity intervals from outlet CDC events."""
    return start_stream(arrivals, store, merge_history, interval)


def warehouse_cycles(
    arrivals: Arrivals, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates completed and open cycles from scan events."""
    return start_stream(arrivals, store, merge_cycles, interval)
