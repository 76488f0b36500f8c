"""Structured Streaming jobs for export lines that keep arriving."""

from .arrivals import (
    ARRIVAL_SCHEMA,
    ArrivalIngest,
    StreamClassifier,
    arrival_quarantine,
    first_deliveries,
    read_companies,
    read_delivery_stream,
    read_predictions,
    read_quarantine,
    start_ingest,
)

__all__ = [
    "ARRIVAL_SCHEMA",
    "ArrivalIngest",
    "StreamClassifier",
    "arrival_quarantine",
    "first_deliveries",
    "read_companies",
    "read_delivery_stream",
    "read_predictions",
    "read_quarantine",
    "start_ingest",
]
