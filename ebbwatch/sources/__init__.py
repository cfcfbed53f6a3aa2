"""Readers and writers for warehouse tables, databases, CSV files and stored results."""
