"""End-to-end jobs: each takes a session and a folder of tables and returns a DataFrame.

Reference SQL constants beside the jobs state the same result for DuckDB over
views named after the tables; the test suite compares the two.
"""
