"""Column-level helpers: parsing of shop text, availability predicates, page reading."""

from stockroom.functions import parsing, status

__all__ = ["parsing", "status"]
