"""Shared test utilities: row builders, a small adversarial dataset and SQL comparison helpers."""
