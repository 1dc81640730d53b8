"""Prepare a training corpus: keep good documents, once each, without benchmark passages, and pack them.

Run it with ``run(spark, root)``, where ``root`` holds documents.parquet, labels.parquet and
benchmark.parquet. Each stage takes and returns the columns of documents, except the last, which
returns the packed pieces. A stage's result is to be written before the next stage starts, as that
removes the intermediate tables of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.decontamination import contamination
from kindred.llm.encoding import tokenizer_path
from kindred.llm.packing import packed_documents
from kindred.llm.quality import fit_quality, score_quality
from kindred.llm.simhash import near_duplicates
from kindred.llm.suffix_array import remove_repeated
from kindred.llm.text import table
from kindred.session import cut_lineage, recorded_copies, remove_copies

PASSAGE_WORDS = 50
PASSAGE_BYTES = 4 * PASSAGE_WORDS
"""Repeated strings are searched from this length on: so many words of three letters, with their spaces."""

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def _stage(work: Stage) -> Stage:
    """Remove what the stage before has left in the work folder, then run this one."""

    @wraps(work)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        remove_copies(spark, _left_over)
        with recorded_copies() as made:
            result = work(spark, docs, root)
        _left_over.extend(made)
        return result

    return run


def _apart(docs: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list]:
    """``docs`` with columns called like one of ``names`` renamed, and the selection that gives its own columns back."""
    other = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c.lower() in names}
    return docs.withColumnsRenamed(other), [F.col(f"`{other.get(c, c)}`").alias(c) for c in docs.columns]


def _numbered(docs: DataFrame, by_id: bool = True) -> DataFrame:
    """A stored copy of ``docs`` with a unique ``_number`` for each row, as ids may be missing or repeated.

    With ``by_id``, numbers ascend with doc_id, rows without one last.
    """
    if by_id:
        docs = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))  # the hash spreads rows without an id
    return cut_lineage(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered")


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as bad, by a ranking learned from the labelled ones."""
    model = fit_quality(docs, table(spark, root, "labels"))
    rows, own = _apart(docs, ("score",))
    return score_quality(rows, model).where("score >= 0.5").select(*own)


@_stage
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicates(rows, shingle=4, distance=4, key="_number")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_number"))
    return rows.join(first, "_number", "left_semi").select(*docs.columns)


@_stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already holds; drop documents of which nothing is left.

    A passage has 50 words or 400 bytes. Fifty words of less than 200 bytes in all are not found.
    """
    rows, own = _apart(docs, ("n_bytes", "n_removed", "n_spans", "kept"))
    cut = remove_repeated(_numbered(rows), PASSAGE_BYTES, keep_first=True, key="_number", words=PASSAGE_WORDS)
    cut = cut.where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(*own)


@_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = _numbered(docs, by_id=False)
    found = contamination(rows.select(F.col("_number").alias("doc_id"), "text"), table(spark, root, "benchmark"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("_number"))
    return rows.join(hit, "_number", "left_anti").select(*docs.columns)


@_stage
def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of at most 2048 tokens."""
    return packed_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each from the written result of the one before."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
