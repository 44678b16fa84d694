"""Predefined queries over an input directory, each a function taking ``(spark, input_dir)``.

A query that wraps a job executes it as a dry run, using fresh state and output directories under
the shared checkpoint directory, so existing data is not modified. Most queries have a companion
``.sql`` file with the equivalent query in plain DuckDB SQL; the tests compare the two results.
"""
