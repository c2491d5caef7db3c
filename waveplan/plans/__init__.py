"""Jobs: functions with the signature ``(spark, source, ...)`` that read the input tables and return one result.

``source`` is the location of the input tables (see `waveplan.sources.tables`). Jobs that write tables
take a ``target``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that report
on stored tables read them from ``target``, or build them first if no target is given.
"""
