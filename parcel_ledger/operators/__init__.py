"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that iterate or reuse an intermediate result materialize it to scratch storage
first, and therefore trigger Spark jobs when called.
"""
