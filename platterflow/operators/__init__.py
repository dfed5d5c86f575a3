"""Relational building blocks over the catalogue tables."""
