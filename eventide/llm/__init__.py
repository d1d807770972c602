"""Text operators for preparing language-model training data at scale.

Each module holds one operator on a table of documents (or web pages); nothing else in the
package imports this one.  ``queries`` runs them over a folder of tables.
"""
