"""DataFrame transformations that take no file paths and have no persistent side effects."""
