"""Declarative data quality rules, rule evaluation and reporting."""
