"""Operators that turn a raw text corpus into training data for a language model.

Every operator processes texts without truncation and returns a result for every input row. Null
text is treated as empty. Nothing else in the library depends on this subpackage.
"""
