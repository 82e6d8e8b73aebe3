"""Column functions.

Most take and return Spark SQL expression strings. An expression over 25 factors has hundreds of
nodes; a string reaches the JVM in one call, whereas ``Column`` objects would need several calls
per node.
"""
