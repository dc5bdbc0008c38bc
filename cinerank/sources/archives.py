"""Zip exports: list members and lines of each archive inside Spark tasks.

Archives arrive in the binary-file layout (path, modification_time, length,
content), either from a table or from ``spark.read.format("binaryFile")``
over an upload folder. One archive is one input row, so the work spreads
over as many tasks as there are archives; a Python table function opens each
archive and streams out its CSV lines, and all parsing then happens in Spark
expressions.
"""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf

from cinerank._shipping import ship_with_tasks

ship_with_tasks(__name__)

LINES_SCHEMA = "member: string, line_no: bigint, line: string, error: string"


@udtf(returnType=LINES_SCHEMA)
class ArchiveLines:
    """Yield (member, line_no, line, null) for each line of each matching member.

    Each member is first read through in chunks to check it decompresses
    cleanly, then streamed line by line (split on newline bytes only), so a
    task holds one line at a time, not a whole member. An archive that cannot
    be opened, or a member that fails its check, yields one row with the
    error text and no lines; a line that is not UTF-8 yields an error row
    for that line.
    """

    def eval(self, content: bytes, suffix: str):
        try:
            archive = zipfile.ZipFile(io.BytesIO(bytes(content)))
            names = [n for n in archive.namelist() if n.endswith(suffix)]
        except Exception as exc:
            yield None, None, None, f"{type(exc).__name__}: {exc}"
            return
        for name in names:
            try:
                with archive.open(name) as member:
                    while member.read(1 << 20):
                        pass
            except Exception as exc:
                yield name, None, None, f"{type(exc).__name__}: {exc}"
                continue
            with archive.open(name) as member:
                for i, raw in enumerate(member, start=1):
                    try:
                        text = raw.rstrip(b"\n").decode("utf-8")
                    except UnicodeDecodeError as exc:
                        yield name, i, None, f"line {i}: {exc}"
                        continue
                    yield name, i, text, None


def read_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Archives in an upload folder, in the binary-file layout."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


def archive_lines(archives: DataFrame, suffix: str = "/ratings.csv") -> DataFrame:
    """path, member, line_no, line, error for members whose name ends with ``suffix``."""
    spark = archives.sparkSession
    spark.udtf.register("cinerank_archive_lines", ArchiveLines)
    view = f"cinerank_archives_{abs(hash((id(archives), suffix)))}"
    archives.select("path", "content").createOrReplaceTempView(view)
    literal = suffix.replace("'", "''")
    return spark.sql(f"SELECT a.path, t.member, t.line_no, t.line, t.error FROM {view} a, "
                     f"LATERAL cinerank_archive_lines(a.content, '{literal}') t")
