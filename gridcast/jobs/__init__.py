"""Job entry points.

Every job takes a SparkSession and `source`, the input table directory, and returns a DataFrame.
Jobs that also write tables, models or reports take `output`, the directory to write them to.
"""
