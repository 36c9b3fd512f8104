"""Reusable DataFrame operators. All are independent of the sales schema and handle hot keys."""
