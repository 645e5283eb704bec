"""Operations that turn a large text corpus into language-model training data.

Each module holds one operation as functions over DataFrames, and a job that
applies it to the tables of a data folder.  Nothing outside this subpackage
imports it.
"""
