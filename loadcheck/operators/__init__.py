"""DataFrame transformations that do not open connections or modify tables."""
