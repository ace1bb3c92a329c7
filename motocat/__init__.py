"""motocat: a Spark catalog builder for captured motorcycle product pages.

Captured pages (HTML, listed images, links and an extracted JSON payload) go in;
image, specification, product, asset and status tables come out.  Every
operator is a DataFrame transformation, so the same code runs on a laptop and
on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
