"""Predefined queries. Each takes a SparkSession and the source table directory, and returns a DataFrame.

The queries use the run dates in `schedule`. Those that write data use a new scratch folder. The `*_sql` modules
provide independent reference implementations in DuckDB SQL, and the tests compare the two.
"""
