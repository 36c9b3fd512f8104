"""Incremental table maintenance between full refreshes, at a cost proportional to the size of the change."""
