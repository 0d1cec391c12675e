"""The loan book over time: an initial snapshot plus a CDC feed with late-arriving changes, duplicates and deletes."""
