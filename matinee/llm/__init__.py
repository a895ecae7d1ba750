"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they return one row per input row, so duplicate rows produce duplicate results and empty
input produces empty output. Null text is treated as empty, text is never truncated, and other
columns are ignored regardless of their names.
"""
