"""DataFrame operators of the catalog: routing, page loading, image and
specification rules, product records, assets and capture monitoring."""
