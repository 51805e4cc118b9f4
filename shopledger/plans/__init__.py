"""Composite reports: one plan per report, combining several operators."""
