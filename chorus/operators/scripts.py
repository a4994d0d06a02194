"""Writing systems of comments (Unicode Script property of their letters)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Code points span 0 .. 0x10FFFF.
CODE_POINTS = 0x110000
NO_SCRIPT = "None"
# Unicode long names whose capitalisation is not "each underscore-separated part capitalised".
SPECIAL_NAMES = {"SIGNWRITING": "SignWriting"}


def script_name(java_name: str) -> str:
    """Unicode long script name from Java's enum name (OLD_ITALIC -> Old_Italic)."""
    if java_name in SPECIAL_NAMES:
        return SPECIAL_NAMES[java_name]
    return "_".join(part.capitalize() for part in java_name.split("_"))


_TABLES: dict[str, tuple[np.ndarray, list[str]]] = {}


def letter_scripts(spark: SparkSession) -> tuple[np.ndarray, list[str]]:
    """The letter-to-script table of :func:`build_letter_scripts`, built once per application."""
    app = spark.sparkContext.applicationId
    if app not in _TABLES:
        _TABLES[app] = build_letter_scripts(spark)
    return _TABLES[app]


def build_letter_scripts(spark: SparkSession) -> tuple[np.ndarray, list[str]]:
    """Script id of every letter code point (-1 for non-letters) and the id -> name list.

    The table is computed by a Spark job over all code points with the JVM's
    Unicode data (the same data Spark's regular expressions use); its size is
    fixed by Unicode, not by the data. Ids follow name order, so the least id
    among tied scripts is the least name.
    """
    cps = spark.range(0, CODE_POINTS).select(F.col("id").cast("int").alias("cp"))
    letters = cps.where(F.expr("reflect('java.lang.Character', 'isLetter', cp) = 'true'"))
    named = (letters.select("cp", F.expr("reflect('java.lang.Character$UnicodeScript', 'of', cp)")
                            .alias("script"))
             .groupBy("script").agg(F.collect_list("cp").alias("cps")))
    rows = named.collect()
    names = sorted({script_name(r["script"]) for r in rows})
    index = {n: i for i, n in enumerate(names)}
    table = np.full(CODE_POINTS, -1, dtype=np.int16)
    for r in rows:
        table[np.asarray(r["cps"], dtype=np.int64)] = index[script_name(r["script"])]
    return table, names


def comment_scripts(comments: DataFrame) -> DataFrame:
    """Per script: rows written mainly in it, and its letters summed over all rows.

    A row's main script is the script with the most letters in its comment
    (ties to the least name); a comment without letters counts for ``None``.
    The letters of a batch are counted together, by row and script.
    """
    spark = comments.sparkSession
    shared = spark.sparkContext.broadcast(letter_scripts(spark))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            scripts = table[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")]
            row, letter = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), scripts >= 0
            held = np.bincount(row[letter] * len(names) + scripts[letter], minlength=len(texts) * len(names)).reshape(-1, len(names))
            written = held.any(axis=1)
            main, letters = np.bincount(held[written].argmax(axis=1), minlength=len(names)), held.sum(axis=0)
            used, without = np.flatnonzero(letters), int((~written).sum())
            rows = [(names[k], int(main[k]), int(letters[k])) for k in used] + [(NO_SCRIPT, without, 0)] * (without > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
                ["script", "comments", "letters"])

    counts = comments.select("comment").mapInArrow(count, "script string, comments long, letters long")
    return counts.groupBy("script").agg(F.sum("comments").alias("comments"), F.sum("letters").alias("letters"))
