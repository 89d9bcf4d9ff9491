"""Preparing text corpora for language-model training: shards, filters, de-duplication, tokens.

Each module holds one operator with its own interface; ``jobs`` applies them to whole tables.
Nothing else in the library imports this package.
"""
