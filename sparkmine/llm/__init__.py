"""Operations for preparing text corpora: duplicates, repeats, scoring, filtering, mixing and encoding.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns, ignore every other column and
read null texts as empty ones.
"""
