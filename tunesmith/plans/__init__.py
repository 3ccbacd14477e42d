"""Pipelines and analyses built from the operators: warehouse, lake, keyed tables and reports."""
