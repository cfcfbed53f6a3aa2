"""DataFrame transformations that are independent of storage paths and run dates."""
