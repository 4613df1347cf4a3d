"""Text corpus preparation for language model training.

Filtering:      ``url_filter``, ``language_id``, ``quality``, ``class_lm``, ``license_scan``
Deduplication:  ``exact_dedup``, ``jaccard_join``, ``decontamination``
Output:         ``packing``, ``token_files``

``queries`` runs each of these on a directory of tables. The remaining modules are helpers.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Every input row counts as a document, even if its id is null or duplicated.
- Null text is treated as an empty string, and texts are never truncated.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor recomputes only one step.
Nothing else in the library depends on this package.
"""
