"""Text-corpus preparation for language-model training, as Spark jobs.

Every module holds one operator. Operators read only the columns they name
(``doc_id`` and ``text``, plus ``lang`` or labels where a model is learned), so
further columns never clash. Models whose size has a proven bound travel with
the tasks; everything that grows with the corpus stays in DataFrames.
"""
