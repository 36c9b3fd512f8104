"""Warehouse storage and the jobs that create, load, refresh, query and export its tables."""
