"""Column expressions shared by the operators: vocabularies, buckets, measures."""
