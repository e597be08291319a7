"""Reference queries (DuckDB SQL) that define expected job output, one module per job module.

The queries favor clarity and correctness over performance, and share no logic with the
Spark code. They expect each input table to be registered as a view of the same name.
"""
