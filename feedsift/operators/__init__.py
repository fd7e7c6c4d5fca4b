"""DataFrame transformations for everything except keyword matching."""
