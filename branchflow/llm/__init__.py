"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (or conversations) and the
query that runs it over a folder of landed tables. Nothing else in the library
imports this package.

Conventions shared by all of them:

* An input column whose name is also the name of a result column is replaced.
* A NULL text counts as an empty one. Empty tables give empty results.
* Words are runs of characters other than space, tab, line feed, vertical tab,
  form feed and carriage return.
"""
