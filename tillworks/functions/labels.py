"""Business report labels for ratings, stock levels and order total reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# (minimum rating, label) pairs, highest band first. The last band has no lower bound.
RATING_BANDS = (
    (Decimal("4.5"), "4.5 - 5.0 (Excelente)"),
    (Decimal("4.0"), "4.0 - 4.4 (Muy Bueno)"),
    (Decimal("3.0"), "3.0 - 3.9 (Bueno)"),
    (None, "< 3.0 (Regular)"),
)

# Reconciliation statuses: whether an order's header total matches its lines, or which is missing.
TOTAL_MATCHES = "COINCIDE"
TOTAL_DIFFERS = "NO COINCIDE"
NO_HEADER = "SIN CABECERA"
NO_LINES = "SIN LINEAS"

# Stock alert levels, most urgent first.
STOCK_CRITICAL = "CRITICO"
STOCK_LOW = "BAJO"
STOCK_OK = "OK"

RatingBands = Sequence[tuple[Decimal | None, str]]


def rating_band(bands: RatingBands = RATING_BANDS) -> Column:
    """Return the label of the first band whose lower bound ``rating`` meets."""
    return coalesce(
        *(
            (
                lit(label)
                if min_rating is None
                else when(col("rating") >= min_rating, label)
            )
            for min_rating, label in bands
        )
    )


def reconciliation_status(header_total: Column, line_total: Column) -> Column:
    """Label whether an order's header and line totals match exactly, or which one is missing."""
    return (
        when(header_total.isNull(), NO_HEADER)
        .when(line_total.isNull(), NO_LINES)
        .when(header_total == line_total, TOTAL_MATCHES)
        .otherwise(TOTAL_DIFFERS)
    )


@dataclass(frozen=True)
class StockPolicy:
    """Stock alert thresholds: the minimum rating to monitor, and the low and critical levels."""

    min_rating: Decimal = Decimal("4.0")
    low: int = 30
    critical: int = 10

    def well_rated(self) -> Column:
        return col("rating") >= self.min_rating

    def low_on_stock(self) -> Column:
        return col("stock") < self.low

    def at_risk(self) -> Column:
        return self.well_rated() & self.low_on_stock()

    def level(self) -> Column:
        """Return the alert level based on the ``rating`` and ``stock`` columns."""
        return (
            when(~self.at_risk(), STOCK_OK)
            .when(col("stock") < self.critical, STOCK_CRITICAL)
            .otherwise(STOCK_LOW)
        )


DEFAULT_STOCK_POLICY = StockPolicy()
