"""Preparing text corpora for language-model training: filters, deduplication, mixing, output.

Every module holds one operator on a ``documents`` table (doc_id, text, lang, source, ...) and
the query that runs it over a warehouse folder.
"""
