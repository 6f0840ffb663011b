"""Text corpus preparation for language-model training: deduplication, filtering and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. The rest of the library does
not depend on this subpackage.
"""
