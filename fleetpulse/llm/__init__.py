"""Operators that prepare text for language-model training.

Each module holds one operator as a DataFrame step and the named job that
applies it to a table folder. Nothing else in the library imports this package.
"""
