"""The named queries and jobs, each a function of a session and a folder of tables that returns a DataFrame.

Those that write take an `out_dir`, which may be `data_dir` itself, and use a new scratch folder without one. They
copy a table there before first changing it, and return what they read back. Given the same `out_dir` again, they
carry on from what it holds. Beside each module, `<module>_sql` states the same results in DuckDB SQL for the tests.
"""
