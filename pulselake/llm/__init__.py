"""Prepare training data for language models: filter, deduplicate, scrub, mix and pack a corpus.

``queries`` applies the operators to a directory of tables. ``corpus`` defines their shared rules for malformed rows.
"""
