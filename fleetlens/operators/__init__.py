"""DataFrame operators of the trip analytics flow, grouped by subject."""
