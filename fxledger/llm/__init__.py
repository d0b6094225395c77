"""Preparation of training text: scoring, filtering, deduplicating, tokenizing and sharding documents.

Nothing else in the library imports this package.
"""
