"""Repair of sales records from the store master, the catalog and their own other values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.functions.calendar import iso_week_label
from dropscope.operators.prepare import derived_cost, master_attribute

REPAIRED_COLUMNS = ["txn_id", "sale_date", "week", "region", "store_id", "sku", "category", "product_name", "shift",
                    "units_sold", "unit_price", "revenue", "cost"]


def _exact_quotient(a: Column, b: Column) -> Column:
    """a / b for whole numbers; null when that isn't one whole number."""
    divisor = F.nullif(b, F.lit(0))
    return F.when(a % divisor == 0, F.call_function("div", a, divisor))


def restored_amounts() -> dict[str, Column]:
    """units_sold, unit_price and revenue, where the one that is missing follows from the other two.

    A value is restored only if it is the single one of its type with revenue = units_sold x unit_price.
    """
    units, price, revenue = (F.col(c) for c in ("units_sold", "unit_price", "revenue"))
    cents = lambda money: (money * 100).cast("bigint")
    return {
        "units_sold": F.coalesce(units, _exact_quotient(cents(revenue), cents(price))),
        "unit_price": F.coalesce(price, (_exact_quotient(cents(revenue), units).cast("decimal(20,0)")
                                         * F.lit("0.01").cast("decimal(2,2)")).try_cast("decimal(10,2)")),
        "revenue": F.coalesce(revenue, (units.cast("decimal(20,0)") * price).try_cast("decimal(18,2)")),
    }


def catalog_match(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``sku`` and the catalog's category by product name and category; ``matches`` counts the catalog rows.

    Case and outer spaces of the category don't matter, and a missing one matches any. Both stay
    null unless exactly one catalog row matches.
    """
    plain = F.lower(F.trim("category"))
    # The rollup's row without a category stands for all categories of a product.
    entries = (catalog.dropna(subset=["product_name", "category"])
               .select("product_name", plain.alias("_plain"), F.struct("sku", "category").alias("entry"))
               .rollup("product_name", "_plain").agg(F.count("*").alias("matches"), F.max("entry").alias("entry"))
               .where("product_name IS NOT NULL").withColumnsRenamed({"product_name": "_name", "_plain": "_of"}))
    joined = df.withColumn("_plain", plain).join(
        entries, (F.col("product_name") == F.col("_name")) & F.col("_plain").eqNullSafe(F.col("_of")), "left")
    only = lambda field: F.when(F.col("matches") == 1, F.col(f"entry.{field}"))
    return joined.withColumns({"sku": only("sku"), "category": only("category")}).drop("_plain", "_name", "_of", "entry")


def repaired_sales(df: DataFrame, outlets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every sale with what the masters and its other values say, and the ``reason`` why it can't be trusted.

    ``df`` has one row per transaction. The reason is null for whole rows; else it says that no or
    several catalog rows match, or names the first column that is still missing.
    """
    placed = catalog_match(master_attribute(df, outlets, "store_id", "region"), catalog)
    whole = (placed.withColumn("week", iso_week_label(F.col("sale_date"))).withColumns(restored_amounts())
             .withColumn("cost", F.coalesce("cost", derived_cost(F.col("revenue")))))
    product = F.when(F.col("product_name").isNull(), "product_name missing").when(
        F.col("matches").isNull(), "not in the catalog").when(F.col("matches") > 1, "several catalog entries")
    missing = [F.when(F.col(c).isNull(), f"{c} missing") for c in REPAIRED_COLUMNS]
    return whole.withColumn("reason", F.coalesce(product, *missing)).select(*REPAIRED_COLUMNS, "reason")
