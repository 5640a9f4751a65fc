"""Batch text-to-SQL question answering: a model generates SQL, Spark runs it, and a model summarises the result."""
