"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. See :mod:`timepoint.llm.corpus` for how the
document operators handle nulls and duplicates.
"""
