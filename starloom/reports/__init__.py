"""Reports on the star schema.

A report reads the stored tables if it is given `warehouse_dir`. Otherwise it derives only the required
columns from the sources and returns the same rows. Monetary amounts are summed as exact decimals.
"""
