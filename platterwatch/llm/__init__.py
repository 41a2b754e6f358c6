"""Text corpus preparation for language model training: filter, deduplicate, score, tokenize and archive.

The operators take **documents**: any DataFrame with an integer ``doc_id`` and a string ``text``.
They never read other columns, so those may have any name. The rest of the library does not depend
on this package.
"""
