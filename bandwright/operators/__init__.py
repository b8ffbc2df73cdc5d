"""DataFrame transformations. They do not read hard-coded tables or write job output."""
