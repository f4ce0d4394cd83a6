"""Preparation of training text: cleaning, de-duplication, scoring and mixing of documents.

Every operator takes a DataFrame with at least ``doc_id`` (an integer) and
``text`` and looks at no other column unless it says so, so further columns may
have any name.  A null text counts as an empty one.  ``queries`` applies each
operator to the ``documents`` table of a data folder.
"""
