"""Runnable jobs: each reads the feeds from a folder of tables, runs the operators and, where
the job lands results, writes them below a folder it is given (by default a fresh folder under
the session's ``spark.checkpoint.dir``)."""
