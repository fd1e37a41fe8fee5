"""The registry's business logic as DataFrame transformations, independent of storage paths."""
