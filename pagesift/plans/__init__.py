"""Predefined queries over a directory of input tables. Each is called as `query(spark, data_dir)`.

Queries that write output also accept `work_dir`. If it is omitted, output goes to the application's
scratch directory and is kept until the application exits. Each module has a companion `<module>_sql.py`
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
