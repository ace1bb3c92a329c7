"""Specification documents: one HTML file per page, named after its model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spec_documents(rows: DataFrame, site_label: str) -> DataFrame:
    """Name each (page_id, fragment, model) row ``{label}/{label} {name}.html``.

    ``name`` is the model with path separators replaced by '_'; a null model,
    or one shared by several rows, falls back to the page id so no two
    documents collide.  Returns page_id, folder, name, path and content.
    """
    shared = (rows.where(F.col("model").isNotNull()).groupBy("model")
              .agg(F.count(F.lit(1)).alias("n_same")))
    named = rows.join(shared, "model", "left")
    safe_model = F.translate(F.col("model"), "/\\", "__")
    name = (F.when(F.col("model").isNull() | (F.col("n_same") > 1), F.col("page_id").cast("string"))
            .otherwise(safe_model))
    file_name = F.concat(F.lit(f"{site_label} "), name, F.lit(".html"))
    return named.select("page_id", F.lit(site_label).alias("folder"), file_name.alias("name"),
                        F.concat(F.lit(f"{site_label}/"), file_name).alias("path"),
                        F.col("fragment").alias("content"))
