"""Named jobs over the project's tables. Each job takes a session and the folder
holding the tables and returns its result as a DataFrame. Where a job's result
can be stated in SQL, a constant beside it gives that SQL (DuckDB dialect, one
view per table) and the tests compare the two."""
