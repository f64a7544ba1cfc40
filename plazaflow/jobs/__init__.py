"""Job entry points that read and write tables.

Each module ends with its named queries. These run the jobs on a data directory, write all output to scratch space and
return the result, so the data directory is never modified.
"""
