"""Declared schemas and batch and streaming readers for the warehouse tables."""

from armsize.sources.arrivals import ArrivalIndex
from armsize.sources.schemas import SCHEMAS, SchemaError
from armsize.sources.warehouse import (
    EVENT_SAMPLE_FACTOR,
    Sources,
    read_stream,
    read_table,
)

__all__ = [
    "EVENT_SAMPLE_FACTOR",
    "SCHEMAS",
    "ArrivalIndex",
    "SchemaError",
    "Sources",
    "read_stream",
    "read_table",
]
