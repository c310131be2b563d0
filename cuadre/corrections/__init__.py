"""Bulk corrections to existing records, implemented as pure DataFrame transformations."""
