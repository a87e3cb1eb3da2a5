"""Reports over a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a lazy DataFrame.  The ``*_SQL``
constants beside them state the same results in DuckDB SQL over views of the
same names; the test suite compares the two.
"""
