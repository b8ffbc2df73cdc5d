"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- A document is identified by its (id, text) pair. Null ids are valid and sort first, and different texts with the same
  id are distinct documents. Rows matching on both are duplicates: deduplication operators keep one, while all other
  operators return a result for each.
- Input columns may have any name. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
