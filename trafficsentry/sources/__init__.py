"""Readers for the landing folder and the customer tables, and writers for outputs."""
