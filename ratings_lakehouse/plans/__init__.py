"""Composite jobs: layers, metrics and gate, refreshes, reports and models."""
