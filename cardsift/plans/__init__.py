"""Built-in jobs. Each takes a Spark session and a directory of input tables and returns a DataFrame.

Jobs that persist results write under their ``output`` directory, or to a new directory inside
``spark.checkpoint.dir`` if none is given, and return the data they wrote.
"""
