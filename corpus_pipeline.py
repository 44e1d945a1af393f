"""Documents prepared for training a language model, in stages.

Low-quality documents go, then exact copies, then near copies; the sources are
mixed by weight, and the mix is encoded into token ids. ``run`` writes each
stage's result under the session's ``spark.checkpoint.dir`` and reads it back
as the next one's input, so a stage that fails is repeated on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.bpe import encode_documents
from recurra.llm.exact_duplicates import exact_duplicate_groups
from recurra.llm.mixing import mix_documents
from recurra.llm.near_duplicates import near_duplicate_groups
from recurra.llm.quality import good_documents, resample
from recurra.llm.storage import read_documents, stored


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id a decision keeps."""
    kept = decisions.filter("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what importance resampling draws towards documents labelled as good."""
    return _kept(docs, resample(docs, good_documents(spark, sf_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return _kept(docs, exact_duplicate_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return _kept(docs, near_duplicate_groups(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as many words of each source as its weight asks for."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as ranks:
        return encode_documents(docs, ranks.read())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
