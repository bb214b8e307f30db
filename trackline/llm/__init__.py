"""Preparation of text corpora for language-model training.

Filters, deduplication, decontamination, surrogate generation, source mixing and token
files over a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``).
Nothing outside this subpackage imports it.

Tasks that run Python import this package, so install it on the executors or ship it with
``--py-files``.
"""
