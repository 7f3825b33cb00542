"""Jobs: each reads the tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
input tables; writes go to fresh folders under the session's checkpoint dir.
"""
