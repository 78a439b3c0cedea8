"""The guidance corpus: a binary-file listing of text and PDF documents.

``list_guidance_files`` reads a folder with Spark's ``binaryFile`` source; the other
functions take such a listing (``path, modificationTime/modified_at, length, content``) as a
DataFrame, so the same jobs run on a live folder or a stored listing.  PDF text comes from a
supplied page extractor run inside the tasks over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Extensions that are read, matched exactly at the end of the file name.
CORPUS_EXTENSIONS = (".txt", ".pdf")

#: Listed files that one task reads on average.
FILES_PER_TASK = 50

PageExtractor = Callable[[bytes], Iterable[str]]


def list_guidance_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of a folder's files (not recursive) as ``path, modified_at, length, content``."""
    return spark.read.format("binaryFile").load(folder).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length", "content"
    )


def _named(files: DataFrame) -> DataFrame:
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return files.withColumn("file_name", name).withColumn("_parent", parent)


def corpus_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Listed ``.txt`` and ``.pdf`` files lying directly in ``folder`` (by default in any folder
    called ``guidance``), with ``file_name``, ``stem`` and ``extension``."""
    named = _named(files)
    ext = F.regexp_extract("file_name", r"(\.[^.]*)$", 1)
    keep = F.col("_parent").rlike("(^|/)guidance$") if folder is None else F.col("_parent") == folder.rstrip("/")
    keep = keep & ext.isin(list(CORPUS_EXTENSIONS))
    return named.filter(keep).select(
        "path", "file_name",
        F.regexp_replace("file_name", r"\.[^.]*$", "").alias("stem"),
        ext.alias("extension"),
        "length", "content",
    )


def _in_small_parts(files: DataFrame) -> DataFrame:
    """The listed files dealt out to many tasks, as a Python worker holds the contents of all its files at once."""
    return files.repartition(1 + files.count() // FILES_PER_TASK, "path")


def load_guidance_corpus(files: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per listed text or PDF file: name, stem, extension, size in bytes and MB, and
    for text files the UTF-8 content with CRLF and lone CR turned into LF (null for PDFs)."""
    listed = corpus_files(files, folder)
    text = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "\r\n?", "\n")
    return listed.select(
        "file_name", "stem", "extension",
        F.col("length").cast("long").alias("size_bytes"),
        (F.col("length") / F.lit(1_048_576.0)).alias("size_mb"),
        F.when(F.col("extension") == ".txt", text).alias("text"),
    )


def extract_pdf_text(files: DataFrame, extractor: PageExtractor, folder: str | None = None) -> DataFrame:
    """Text of every listed PDF: the extractor's pages joined by a blank line, computed in the
    executors over Arrow batches.  Returns ``file_name, stem, pages, text``."""
    pdfs = corpus_files(_in_small_parts(files), folder).filter(F.col("extension") == ".pdf").select("file_name", "stem", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            pages = [list(extractor(bytes(c))) for c in b["content"]]
            yield pd.DataFrame(
                {
                    "file_name": b["file_name"],
                    "stem": b["stem"],
                    "pages": [len(p) for p in pages],
                    "text": ["\n\n".join(p) for p in pages],
                }
            )

    return pdfs.mapInPandas(run, "file_name string, stem string, pages int, text string")


def corpus_texts(files: DataFrame, extractor: PageExtractor | None, folder: str | None = None) -> DataFrame:
    """``file_name, stem, text`` for every listed file: decoded text files and, when an
    extractor is supplied, extracted PDFs."""
    texts = load_guidance_corpus(_in_small_parts(files), folder).filter(F.col("extension") == ".txt").select("file_name", "stem", "text")
    if extractor is None:
        return texts
    return texts.unionByName(extract_pdf_text(files, extractor, folder).select("file_name", "stem", "text"))
