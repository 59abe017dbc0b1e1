"""Named queries: each takes a session and a folder of input tables and returns a DataFrame.

Queries compose sources, operators and jobs and contain no business logic. Those that run a job
write to a temporary warehouse on shared storage. Where a result can be expressed in SQL, an
independent DuckDB reference implementation is stored next to the query, and the tests compare the two.
"""
