"""Column expressions shared by the operators (JVM-side built-ins only),
plus the small per-row HTML helper used by the DOM pass."""

from motocat.functions.columns import (
    digits_price,
    file_ext,
    first_match,
    host_of,
    strip_quotes,
    strip_ws,
    url_leaf,
    url_path,
)

__all__ = ["digits_price", "file_ext", "first_match", "host_of", "strip_quotes",
           "strip_ws", "url_leaf", "url_path"]
