"""Text files arriving in a watched directory, as line rows.

Files are read line by line, cut at line feeds only, so one large file is
read by several tasks; carriage returns stay in the line.  With
``line_numbers`` each file is read whole instead, which gives every line its
1-based ``line_no``.  The file's path and modification time come from the
file source's ``_metadata`` column.  Files modified before ``start_ts`` are
skipped, since they were there before the job started; keep ``start_ts``
fixed across restarts.  Subfolders are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_lines


def _lines(reader, directory: str, start_ts: str | None, glob: str | None, line_numbers: bool) -> DataFrame:
    reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(directory, wholetext=True) if line_numbers else reader.text(directory, lineSep="\n")
    rows = files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("file_mtime"),
                        F.col("value").alias("line"))
    if start_ts is not None:
        rows = rows.where(F.col("file_mtime") >= F.to_timestamp(F.lit(start_ts)))
    if not line_numbers:
        return rows
    # A final line feed ends the last line instead of starting an empty one.
    body = F.regexp_replace("line", r"\n\z", "")
    return (rows.where("line <> ''")
            .select("path", "file_mtime", F.posexplode(split_lines(body)).alias("pos", "line"))
            .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "file_mtime", "line"))


def text_directory_stream(spark: SparkSession, directory: str, start_ts: str | None = None,
                          max_files_per_trigger: int | None = None, glob: str | None = None,
                          line_numbers: bool = False) -> DataFrame:
    """Streaming line rows ``path, [line_no,] file_mtime, line`` of new files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader, directory, start_ts, glob, line_numbers)


def text_directory(spark: SparkSession, directory: str, start_ts: str | None = None,
                   glob: str | None = None, line_numbers: bool = False) -> DataFrame:
    """The same line rows, read once as a batch over the whole directory."""
    return _lines(spark.read, directory, start_ts, glob, line_numbers)
