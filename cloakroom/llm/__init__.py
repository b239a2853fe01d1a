"""Operators that turn a text corpus into training data. See README.md in this folder for usage.

Operators read ``doc_id`` and ``text``. Other columns pass through, unless an output column with the
same name overwrites them. Nothing else in the library imports this package.
"""
