"""Operators that prepare text and vector tables for training language models.

Nothing else in the library imports this subpackage.
"""
