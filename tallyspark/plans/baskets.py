"""Basket analysis: products that share receipts more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import safe_bigint
from tallyspark.functions.parsing import INTEGER_TEXT
from tallyspark.session import work_folder
from tallyspark.sources.tables import Warehouse


def receipt_counts(detail: DataFrame) -> DataFrame:
    """Receipts per pair of products, per product and in all, from one pass over the lines.

    A receipt lists each product once, after a NULL that stands for the receipt itself. So
    the pair (NULL, product) counts a product's receipts and (NULL, NULL) counts them all.
    """
    receipts = (
        detail.withColumn("running_no", safe_bigint(F.col("running_no")))
        .where("location_id IS NOT NULL AND running_no IS NOT NULL")
        .groupBy("location_id", "sales_date", "running_no")
        .agg(F.sort_array(F.collect_set("product_code")).alias("products"))
        .select(F.concat(F.array(F.lit(None).cast("string")), "products").alias("products"))
    )
    others = F.expr("slice(products, if(at = 0, 1, at + 2), size(products))")
    return (
        receipts.select("products", F.posexplode("products").alias("at", "product_a"))
        .select("product_a", F.explode(others).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("receipts"))
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products on the same receipt, with how far they exceed chance (``lift``)."""
    folder = work_folder(spark, "receipt_counts", fresh=True)
    receipt_counts(Warehouse(spark, root).sales_detail()).write.parquet(folder)
    counts = spark.read.parquet(folder)
    single = counts.where("product_a IS NULL AND product_b IS NOT NULL")
    total = counts.where("product_a IS NULL AND product_b IS NULL").select("receipts").first()
    a = single.select(F.col("product_b").alias("product_a"), F.col("receipts").alias("receipts_a"))
    b = single.select("product_b", F.col("receipts").alias("receipts_b"))
    pairs = counts.where("product_a IS NOT NULL").withColumnRenamed("receipts", "receipts_both")
    both, by_a, by_b = (F.col(c).cast("double") for c in ("receipts_both", "receipts_a", "receipts_b"))
    lift = both * F.lit(float(total[0] if total else 0)) / (by_a * by_b)
    return (
        pairs.join(a, "product_a").join(b, "product_b")
        .select("product_a", "product_b", "receipts_both", "receipts_a", "receipts_b", lift.alias("lift"))
    )


# DuckDB statement of the basket analysis, as a join of the receipts' products with themselves.
PRODUCTS_BOUGHT_TOGETHER_SQL = rf"""
WITH l AS (
  SELECT DISTINCT location_id, sales_date, TRY_CAST(running_no AS BIGINT) AS receipt, product_code AS p
  FROM sales_detail
  WHERE location_id IS NOT NULL AND regexp_matches(running_no, '{INTEGER_TEXT}') AND TRY_CAST(running_no AS BIGINT) IS NOT NULL
),
r AS (SELECT count(*) AS n FROM (SELECT DISTINCT location_id, sales_date, receipt FROM l)),
s AS (SELECT p, count(*) AS n FROM l GROUP BY p),
b AS (
  SELECT x.p AS product_a, y.p AS product_b, count(*) AS n
  FROM l x JOIN l y USING (location_id, sales_date, receipt) WHERE x.p < y.p GROUP BY ALL
)
SELECT product_a, product_b, b.n, sa.n, sb.n, b.n::DOUBLE * (SELECT n FROM r) / (sa.n::DOUBLE * sb.n)
FROM b JOIN s sa ON sa.p = product_a JOIN s sb ON sb.p = product_b
"""
