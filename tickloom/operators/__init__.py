"""DataFrame-to-DataFrame transformations that process all pairs at once and are independent of storage."""
