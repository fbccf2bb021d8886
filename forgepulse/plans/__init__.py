"""Job entry points: functions of (spark, data_dir) that run the library on landing zone tables.

Jobs that write output accept an `output_dir`. Use a separate directory for each job and reuse it
across runs. If omitted, the job writes to a new directory in the session's scratch space.
"""
