"""Row- and column-level security.

These jobs produce restricted copies. They do not restrict reads of the source tables, so permissions on
the sources and on each copy must still be enforced at the storage layer.
"""
