"""Ready-made jobs for the tables of a hospital network.

Each takes a session and the folder that holds the tables as ``<name>.parquet``, and returns a
DataFrame. Jobs that publish do so in a fresh ``Sandbox`` and return what they read back from it.
Beside each module, ``<module>_sql.py`` states its results in plain DuckDB SQL for the tests.
"""
