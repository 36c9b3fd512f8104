"""The star schema and the logical plans that derive its nine tables from the sources. Publishing happens elsewhere."""
