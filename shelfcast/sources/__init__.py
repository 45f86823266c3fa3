"""Readers and writers for input tables, CSV exports, published results and databases."""
