"""Data quality checks, reconciliations and audits. They return results as rows and do not modify data."""
