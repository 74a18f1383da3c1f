"""Jobs: each function reads the stored tables under a folder and returns a DataFrame.

Every job takes ``(spark, tables)`` and optional parameters.  Jobs with a
five-minute schedule take ``as_of`` (epoch seconds, ISO text or datetime);
when omitted it defaults to the latest stored event second of the job's main
table, i.e. the run that would follow the last stored event.  Metric jobs
also take ``corrected=True`` for the corrected definitions (see
:mod:`hotelpulse.plans.requests`).  Jobs that write take an output location,
by default a fresh folder under ``spark.checkpoint.dir``.
"""
