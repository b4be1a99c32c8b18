"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack it.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Extra columns may have
any name: reports omit them, and filters pass them through unchanged. `queries` applies each
operator to a folder of tables. Nothing else in `cardsift` depends on this package.
"""
