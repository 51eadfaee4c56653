"""File operations and scratch space on storage shared by all executors."""
