"""Predictive models trained on warehouse data.

Each job trains only on data available before its `cutoff`. Where later outcomes exist, they are returned alongside
the predictions so that accuracy can be evaluated directly from the output.
"""
