"""DataFrame operators covering the pipeline from raw lines to scored pairs.

The operators share these column names: ``id`` (a string, unique within a table), ``words``, ``n_words``,
``shingles``, ``signature`` and ``bands``. Pair rows contain the columns of both records, suffixed ``_a`` and ``_b``.
"""
