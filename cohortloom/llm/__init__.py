"""Text preparation for LLM training: identification, filtering, deduplication, mixing, packing, formatting, archiving.

Every operator takes DataFrames and returns a DataFrame. They share these conventions:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Rows with a null ID cannot be referenced and are dropped. Each operator documents how it handles duplicate IDs.
- Extra input columns never affect an operator, even if their names collide with its own columns.
- Empty input produces an empty result with the usual schema.
"""
