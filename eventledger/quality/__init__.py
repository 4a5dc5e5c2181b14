"""Data quality checks for the indexed data and its derived views."""
