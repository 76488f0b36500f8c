"""Column expressions shared by the operators: hashing, text fields, numbers and distances."""

from .hashing import unit_hash
from .text import csv_split, unquote, is_blank, parse_amount, parse_number
from .vectors import cosine, euclidean, manhattan, squared_euclidean

__all__ = [
    "unit_hash",
    "csv_split",
    "unquote",
    "is_blank",
    "parse_amount",
    "parse_number",
    "squared_euclidean",
    "euclidean",
    "manhattan",
    "cosine",
]
