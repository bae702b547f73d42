"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own docstring on null, empty, repeated
and clashing input; ``queries`` applies them to a folder of tables.  Nothing
else in the package imports this subpackage.
"""
