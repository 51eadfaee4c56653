"""Readers and writers for extracts, tables and reports on local or cluster storage."""
