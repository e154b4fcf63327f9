"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Reports
read only those two columns; operators that return documents pass all columns through unchanged, regardless
of name. Unless documented otherwise, null text is treated as an empty string, each input row produces
one output row (duplicates included), and empty input produces an empty result.
"""
