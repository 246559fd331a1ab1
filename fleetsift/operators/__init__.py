"""DataFrame transformations. They write no data other than scratch tables."""
