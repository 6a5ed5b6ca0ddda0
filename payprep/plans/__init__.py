"""Composite runs built from the operators: preprocessing and its variants."""
