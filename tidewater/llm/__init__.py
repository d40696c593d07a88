"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or pages) and says
in its docstring how nulls, empty texts, ties and repeated rows are treated.
:mod:`tidewater.llm.jobs` applies the operators to stored tables.
"""
