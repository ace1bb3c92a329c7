"""Image URLs written in a page's raw HTML.

Three patterns run over the raw text (comments and scripts included): image
tag attributes, ``srcset`` lists and CSS ``url()`` calls.  The harvest joins
them in that order, cleans each candidate and keeps first occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motocat.functions.columns import strip_quotes, strip_ws

# Patterns of the harvest, case-insensitive: image tag source attributes,
# srcset values, CSS url() contents, and the non-image resources to skip.
IMG_PATTERN = r"""(?iU)<img[^>]+(?:src|data-src|data-lazy-src|data-original)\s*=\s*['"]([^'"]+)['"]"""
SRCSET_PATTERN = r"""(?iU)srcset\s*=\s*['"]([^'"]+)['"]"""
CSS_URL_PATTERN = r"(?iU)url\(([^)]+)\)"
SKIP_PATTERN = r"(?i)\.(js|css|woff2?|ttf|eot|map)(\?|#|$)"


def img_attribute_urls(html: Column) -> Column:
    return F.regexp_extract_all(html, F.lit(IMG_PATTERN), 1)


def srcset_urls(html: Column) -> Column:
    values = F.regexp_extract_all(html, F.lit(SRCSET_PATTERN), 1)
    pieces = F.transform(values, lambda v: F.transform(
        F.split(v, ","), lambda p: F.substring_index(strip_ws(p), " ", 1)))
    return F.flatten(pieces)


def css_urls(html: Column) -> Column:
    found = F.transform(F.regexp_extract_all(html, F.lit(CSS_URL_PATTERN), 1),
                        lambda u: strip_quotes(strip_ws(u)))
    return F.filter(found, lambda u: ~u.rlike(SKIP_PATTERN))


def harvest_images(html: Column) -> Column:
    """Distinct cleaned image URLs of raw HTML, in the order found; [] for null."""
    every = F.concat(img_attribute_urls(html), srcset_urls(html), css_urls(html))
    cleaned = F.transform(every, lambda u: strip_quotes(strip_ws(u)))
    kept = F.filter(cleaned, lambda u: (u != "") & ~u.startswith("data:"))
    return F.when(html.isNull(), F.array().cast("array<string>")).otherwise(F.array_distinct(kept))


def rows(pages: DataFrame, arr: Column, name: str) -> DataFrame:
    """(page_id, task, pos, name) rows of a per-page array."""
    return (pages.select("page_id", "task", F.posexplode(arr).alias("pos0", name))
            .select("page_id", "task", (F.col("pos0") + 1).cast("int").alias("pos"), name))
