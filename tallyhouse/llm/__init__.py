"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow
these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns replace existing columns of the same name and preserve all others.
- When comparing texts, rows with the same id but different text are distinct documents, and null
  ids sort last.
- Intermediate results are written to ``spark.checkpoint.dir`` to survive executor loss. The input
  should be materialized: it may be scanned several times, and task retries must see the same data.

``queries`` runs each operator with its production settings on a directory of tables.
"""
