"""Data model: the sales fact schema, periods and measures."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of the sales fact table, in stored order.
SALES_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("week", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("shift", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# The eleven columns a delivered sales CSV must name in its header.
CSV_COLUMNS = ["date", "week", "region", "store_id", "category", "product_name",
               "shift", "units_sold", "unit_price", "revenue", "cost"]

# Cost of goods as a share of revenue, used when deriving or auditing cost.
COST_RATIO = "0.35"

# A segment whose rounded revenue change is strictly below this is an anomaly.
ANOMALY_THRESHOLD = -20.0

SEGMENT_KEYS = ("region", "category")


@dataclass(frozen=True)
class Periods:
    """Which column holds the period label and which labels are compared."""

    column: str = "week"
    baseline: str = "Week_1"
    current: str = "Week_2"


@dataclass(frozen=True)
class Measure:
    """An additive measure: output alias, source column and its decimal scale."""

    alias: str
    column: str
    scale: int = 0

    @property
    def total_type(self) -> str:
        """Type of a period total: money keeps its scale with 28 digits."""
        return f"decimal(28,{self.scale})" if self.scale else "bigint"


REVENUE = Measure("revenue", "revenue", 2)
UNITS = Measure("units", "units_sold", 0)


@dataclass(frozen=True)
class Measures:
    """The measures a comparison sums; the first one drives ranking."""

    items: tuple[Measure, ...] = field(default=(REVENUE, UNITS))

    @property
    def primary(self) -> Measure:
        return self.items[0]


DEFAULT_MEASURES = Measures()
REVENUE_ONLY = Measures((REVENUE,))
