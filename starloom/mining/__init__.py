"""Data mining on orders and customers: market basket analysis and household resolution."""
