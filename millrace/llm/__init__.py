"""Operators for preparing language-model training text at scale.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to whole tables. Nothing else in the library imports this package.
"""
