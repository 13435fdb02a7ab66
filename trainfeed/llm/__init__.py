"""Operators that turn a table of raw texts into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string
``text``. It reads no other column, so extra columns may have any name. Texts are always processed
in full, null text is treated as empty, and empty input produces an empty result.
"""
