"""Readers and writers for the order-entry tables, CSV and JSON files, and relational databases."""
