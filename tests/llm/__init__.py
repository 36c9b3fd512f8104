"""Tests for the corpus operators. All texts, insults and chat turns are synthetic."""
