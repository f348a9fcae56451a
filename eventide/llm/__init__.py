"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames with a general interface, and a
small job ``(spark, root) -> DataFrame`` that applies it to one table under
``root``.  Nothing outside this subpackage imports it.

* :mod:`~eventide.llm.pieces` -- sentence-piece encoding with merge dropout, decoding
* :mod:`~eventide.llm.token_counts` -- token counts by rank-synchronous merging
* :mod:`~eventide.llm.vector_search` -- exact top-k inner products
* :mod:`~eventide.llm.language` -- language identification
* :mod:`~eventide.llm.near_duplicates` -- near-duplicate groups
* :mod:`~eventide.llm.passages` -- removal of passages that repeat
* :mod:`~eventide.llm.quality` -- quality rules and compression bands
* :mod:`~eventide.llm.licenses` -- license notices inside texts
* :mod:`~eventide.llm.archive` -- compressed, seekable web archives
* :mod:`~eventide.llm.packing` -- sequences packed into several capacities
* :mod:`~eventide.llm.manifest` -- a digest of a dataset, with proofs for single rows
* :mod:`~eventide.llm.importance` -- a sample that resembles a target set
* :mod:`~eventide.llm.contamination` -- test items repeated inside documents
"""
