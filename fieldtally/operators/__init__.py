"""Reusable relational building blocks on top of the DataFrame API."""
