"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and, for some, ``lang``) and the job that applies it to a folder of tables.
Nothing else in the library depends on this subpackage.
"""
