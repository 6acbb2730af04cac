"""Operators for preparing language-model training text: de-duplication, filtering, mixing, counting and packing."""
