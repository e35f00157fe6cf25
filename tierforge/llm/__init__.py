"""Operators that prepare a text corpus for language-model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. An operator reads only
the columns that it names, so any others may be present under any name. The rest of the library
does not depend on this package.
"""
