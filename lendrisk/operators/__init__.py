"""DataFrame operators that are independent of storage paths and perform no writes."""
