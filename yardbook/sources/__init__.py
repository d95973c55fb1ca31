"""Readers for the auction tables, the uploaded CSV files and table streams."""
