"""Named queries over a directory of input tables: `query(spark, data_dir)` returns a DataFrame.

Queries pass the input tables to the library's operators and jobs. A query that writes data creates
a new store in the cluster's shared directory and does not modify its input.
"""
