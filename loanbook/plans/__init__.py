"""Whole jobs over the loan tables."""
