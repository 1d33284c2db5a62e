"""Fleet production and wind resource analytics.

Cleaned readings in this package are never imputed: a wind value is null unless it was measured.
"""
