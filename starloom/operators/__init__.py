"""Relational building blocks of the loads and reports."""
