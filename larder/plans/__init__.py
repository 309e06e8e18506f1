"""DataFrame transformations that define the silver, gold and mart tables."""
