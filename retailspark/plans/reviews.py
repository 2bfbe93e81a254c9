"""Review counts and ratings per product, order and category.

They stand apart from the product and order marts and join to them by
product_id or order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.operators.joins import dimension_join
from retailspark.sources.catalog import Catalog, job

RATINGS = ("avg_rating", "pct_5_star", "pct_1_2_star")


def _share(condition):
    """Share of all rows that meet a condition; a missing rating does not."""
    return F.avg(F.when(condition, 1.0).otherwise(0.0))


def _rated(reviews: DataFrame, key: str) -> DataFrame:
    return reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"),
        _share(F.col("rating") == 5).alias("pct_5_star"), _share(F.col("rating") <= 2).alias("pct_1_2_star"))


@job
def review_summary(t: Catalog) -> DataFrame:
    """Reviews, mean rating and shares of high and low ratings, one row per
    product, order and category with reviews (column ``level``).

    Repeated rows of a review count once.  A category's ratings are the means
    of its reviewed products' values, so a product with many reviews does not
    outweigh the others.
    """
    reviews = t.reviews.dropDuplicates(["review_id"])
    products = _rated(reviews, "product_id")
    categories = (dimension_join(products, t.products.select("product_id", "category"), "product_id", "inner")
                  .groupBy("category").agg(F.sum("n_reviews").alias("n_reviews"),
                                           *[F.avg(c).alias(c) for c in RATINGS]))
    levels = {"product": products, "order": _rated(reviews, "order_id"), "category": categories}
    keys = {"product_id": "long", "order_id": "long", "category": "string"}
    out = None
    for level, df in levels.items():
        rows = df.select(F.lit(level).alias("level"),
                         *[(F.col(k) if k in df.columns else F.lit(None)).cast(kind).alias(k) for k, kind in keys.items()],
                         "n_reviews", *RATINGS)
        out = rows if out is None else out.unionByName(rows)
    return out
