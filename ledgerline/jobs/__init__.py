"""Ready-to-run jobs over a landing zone folder.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landing
tables, initial targets, control records, run log and table groups, and
returns a DataFrame.  Jobs that write (loads, syncs, streams) write only under
a fresh folder inside the session's shared ``spark.checkpoint.dir``; inputs are
never modified.  Every job takes ``as_of`` and similar parameters as keyword
arguments; the defaults report on the close of the bundled landing window.
"""
