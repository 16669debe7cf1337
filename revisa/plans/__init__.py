"""Whole jobs over one term's stored tables, composed from the operators."""
