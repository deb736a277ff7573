"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last filter ``docs`` and leave
every column unchanged, regardless of column names or null values. Texts are never truncated, and
an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.decontamination import drop_contaminated
from orderlog.llm.frames import filter_kept_documents
from orderlog.llm.language_id import fit_language_profiles, identify_language
from orderlog.llm.simhash import find_near_duplicates
from orderlog.storage.scratch import ScratchSpace

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language profile fitted on the ``docs.lang`` labels.

    Texts that are null, empty, have no letters or use only unknown scripts are dropped. A row with
    a null ``lang`` is scored like any other; if all labels are null, the result is empty.
    Duplicate rows are either all kept or all dropped.
    """
    prediction = identify_language(F.col("text"), fit_language_profiles(docs))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    Null texts are treated as empty, null ids rank last, and duplicate rows collapse to one.
    """
    scratch = ScratchSpace(spark)
    return filter_kept_documents(
        docs, queries.find_duplicate_groups(docs, scratch), scratch
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash matches.

    Texts without words form one component, null ids rank last, and duplicate rows collapse to one.
    """
    scratch = ScratchSpace(spark)
    components = find_near_duplicates(
        docs, scratch, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )
    return filter_kept_documents(
        docs,
        components.selectExpr("doc_id", "doc_id <=> component_id AS kept"),
        scratch,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table.

    Null and empty texts are kept. Each row is checked on its text alone, regardless of its id.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence.

    A null or empty text becomes one end token. Rows with null or duplicate ids are each packed.
    """
    return queries.build_packed_chunks(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir)).rows
    return docs
