"""Serving layer: batched point lookups, listings, SQL access and exports."""
