"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with an integer ``doc_id`` and a string ``text``. Reports return one row
per input row and only their own columns; filters preserve the input schema. Input columns therefore
never collide with generated ones. Nothing else in the library imports this
package.
"""
