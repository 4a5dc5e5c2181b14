"""Column expressions that use only built-in Spark functions, so they run in the JVM.

Parameters of type ``str`` accept a column name or any other SQL expression.
"""
