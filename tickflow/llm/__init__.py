"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with `doc_id` and `text` columns. Each row is a
separate document, even if rows or IDs are duplicated, and null text is treated as empty. Other
columns never affect the result, regardless of their names. `plans` applies the operators to a
directory of exported tables.
"""
