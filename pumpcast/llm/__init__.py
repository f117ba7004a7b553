"""Operators that prepare text corpora for language-model training. Nothing else in the library depends on them.

Unless documented otherwise, operators pass extra input columns through, and an output column overwrites an input
column of the same name. A word is a sequence of characters other than ASCII whitespace.
"""
