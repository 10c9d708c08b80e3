"""Errors raised by the product's checks."""


class DataQualityError(Exception):
    """A refresh broke one or more quality rules, or an input is missing."""
