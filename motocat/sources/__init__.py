"""Table sources: explicit schemas and readers for the capture tables."""

from motocat.sources.tables import (
    ASSET_RESPONSES,
    CAPTURE_PROFILES,
    CRAWL_STARTS,
    PAGE_CAPTURES,
    PAGE_REQUESTS,
    SCHEMAS,
    read_table,
)

__all__ = ["ASSET_RESPONSES", "CAPTURE_PROFILES", "CRAWL_STARTS", "PAGE_CAPTURES",
           "PAGE_REQUESTS", "SCHEMAS", "read_table"]
