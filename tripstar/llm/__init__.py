"""Operations on text corpora and web pages for preparing training data.

Each module holds one operator over DataFrames with its own general
interface; `queries` applies them to the tables of a data folder.
"""
