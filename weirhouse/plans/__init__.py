"""The jobs, by subject area.

A ``run_*`` function is a job's entry point: it takes input and output locations,
and resumes where the last run into the same output stopped. The function named
after the result takes a folder of input tables, runs the job into scratch space
and returns that result. Each area's ``sql`` module states the same results in
plain DuckDB SQL, and the tests compare the two.
"""
