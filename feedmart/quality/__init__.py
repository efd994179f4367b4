"""Declarative data quality rules, rule suites, and audits that explain check failures."""
