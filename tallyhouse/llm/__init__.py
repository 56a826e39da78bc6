"""Operators that turn a web corpus into training data for language models.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to the
tables of an input folder, and ``README.md`` in this folder gives an overview.
"""
