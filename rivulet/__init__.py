"""rivulet: text and JSON event stream analytics on Spark DataFrames.

The same operators run on stored tables and on Structured Streaming
DataFrames:

* ``rivulet.functions``  column expressions (JSON screening, tokenizing, rendering)
* ``rivulet.operators``  DataFrame -> DataFrame operators (events, windows, words, limits)
* ``rivulet.sources``    readers for Kafka, Kafka-shaped files, text directories, sockets
* ``rivulet.streaming``  checkpointed streaming jobs and idempotent sinks
* ``rivulet.plans``      whole-table queries that read a folder of tables
"""

from rivulet.session import build_session, recommended_conf, work_dir

__all__ = ["build_session", "recommended_conf", "work_dir"]
