"""Relational building blocks, data-quality rules, modelling, reports and tables."""
