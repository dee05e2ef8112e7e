"""Jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that write data take an ``output`` directory and store their tables in fixed subdirectories.
It defaults to a new directory in the shared workspace. They return data read back from the output.

Each job module has a companion ``_sql`` module with equivalent DuckDB reference queries. The tests
compare their results.
"""
