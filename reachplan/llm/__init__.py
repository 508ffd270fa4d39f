"""Preparation of text and vector collections for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to a data folder. Nothing outside this package imports it.
"""
