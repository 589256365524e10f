"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``labels`` and ``benchmark`` tables. Every stage but the last preserves its input columns, including any extra ones.
No stage truncates long texts. An empty input table is valid for all stages and produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.frames import read_table, load_or_compute
from tickloom.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tickloom.llm.pii import fit_pii_model, redact_pii
from tickloom.llm.quality import drop_low_quality, fit_quality_rules
from tickloom.llm.queries import pack_for_training
from tickloom.llm.words import limit_arrow_batches
from tickloom.sources.scratch import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed checks or the rules fitted on the labels, including null and empty texts.

    Duplicate rows get the same result and are not deduplicated.
    """
    limit_arrow_batches(spark)
    return drop_low_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each group of exact and near duplicates. Identical rows collapse to one."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept.

    Duplicate rows get the same result and are not deduplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping every row. Recompute ``n_chars`` if present (null for null text)."""
    redacted = redact_pii(docs, fit_pii_model(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks into 4096-token sequences. Null text yields only the EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet under the stage's name.

    Pass the ``output`` of a failed run to resume after its last completed stage. Checkpoints are reused, so different
    input needs a different directory. Defaults to a new directory under the shared checkpoint directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = load_or_compute(spark, output, name, partial(stage, spark, docs, sf_dir))
    return docs
