"""Preparation of language-model training text: scoring, filtering, de-duplication, packing and storage."""
