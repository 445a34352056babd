"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that
applies it to the ``documents``, ``pages``, ``benchmark`` or
``conversations`` table of a data root.
"""
