"""The four recruiting funnel event types and their aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"

# Maps each funnel event type in custom_track to its count column.
COUNT_COLUMN = {
    CLICK: "clicks",
    CONVERSION: "conversion",
    QUALIFIED: "qualified",
    UNQUALIFIED: "unqualified",
}
FUNNEL_TYPES = tuple(COUNT_COLUMN)
FUNNEL_COUNTS = tuple(COUNT_COLUMN.values())


def is_event_type(*event_types: str) -> Column:
    """Check whether the event matches any given type. Case- and whitespace-sensitive."""
    return col("custom_track").isin(*event_types)


def count_by_event_type(*event_types: str) -> list[Column]:
    """Return an aliased count expression per event type, defaulting to all four."""
    return [
        count_if(is_event_type(t)).alias(COUNT_COLUMN[t])
        for t in event_types or FUNNEL_TYPES
    ]


def click_cost() -> Column:
    """Return the cost of an event: the bid for a click, otherwise 0."""
    return when(is_event_type(CLICK), col("bid")).otherwise(0.0)


def click_spend(alias: str = "spend") -> Column:
    return F.sum(click_cost()).alias(alias)
