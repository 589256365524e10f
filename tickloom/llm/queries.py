"""Predefined jobs that each apply one text operator, with production settings, to a full table in a data directory.

The directory contains the Parquet tables ``documents (doc_id, text, lang, ...)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``conversations (conv_id, turn, role, text)`` and
``embeddings (vec_id, embedding, label)``. Jobs that send text to Python workers limit the session's Arrow batch size.
The ``*_SQL`` constants are equivalent DuckDB queries that the tests compare against the Spark results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tickloom.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from tickloom.llm.chat import rotate_perspectives
from tickloom.llm.decontamination import flag_contaminated
from tickloom.llm.frames import read_table
from tickloom.llm.jaccard import SimilarityConfig, near_duplicate_groups
from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.lexical_search import rank_documents
from tickloom.llm.licenses import fit_license_model, scan_licenses
from tickloom.llm.negatives import mine_hard_negatives
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii import find_pii, fit_pii_model
from tickloom.llm.pii_labelers import BASE_KINDS
from tickloom.llm.quality import fit_quality_rules, evaluate_quality
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokens import tokenizer_file
from tickloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tickloom.llm.words import limit_arrow_batches
from tickloom.sources.scratch import new_run_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two word substitutions."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks the 25% excluded from training to measure accuracy."""
    limit_arrow_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    languages_df = identify_languages(
        documents, fit_language_model(documents.where(~is_held_out))
    )
    return languages_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the quality labels and return each document's statistics, filter result and rejecting rule."""
    limit_arrow_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        documents, fit_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece's position and checksum."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents using EOS token id 1 and return the pieces with their token ``ids`` and CRC-32 checksums."""
    limit_arrow_batches(documents.sparkSession)
    pieces_df = pack_documents(
        documents, tokenizer_file(TOKENIZER), end_id=1, capacity=4096
    )
    return pieces_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to binary token files using EOS token id 2, then read back a summary of each document."""
    limit_arrow_batches(spark)
    output = output or new_run_dir(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output,
        tokenizer_file(TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a SHA-256 digest of the base spans."""
    documents = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    all_spans = format_spans(col("spans")).alias("spans")
    pii_df = find_pii(documents, fit_pii_model(documents))
    return pii_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        all_spans,
        size("spans").alias("n_spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families whose notices appear in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"), fit_license_model())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. ``held_out`` marks the 20% excluded from training."""
    limit_arrow_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scores_df = score_toxicity(documents, model)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "spans"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(width=4, threshold=0.85),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    limit_arrow_batches(spark)
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives from the embeddings table, using ids divisible by 100 as anchors."""
    return mine_for_training(read_table(spark, data_dir, "embeddings"))


def mine_for_training(embeddings: DataFrame) -> DataFrame:
    """Mine five positives per anchor (ids divisible by 100), each with five negatives at 80-100% of the positive's score."""
    return mine_hard_negatives(embeddings, col("vec_id") % 100 == 0)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and return SHA-256 digests of the token ids and decoded text."""
    limit_arrow_batches(spark)
    bpe = ByteBpe(spark, tokenizer_file(BYTE_RANKS))
    decoded_df = decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"), bpe), bpe
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded_df.select("doc_id", "n_tokens", *digests)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


_TERMS_SQL = r"""unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_SEARCH_SQL = f"""
    WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents)
                    GROUP BY ALL),
         lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
         corpus AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
         factors AS (SELECT doc_id, 10 + 90 * n * n_documents // n_terms AS m FROM lengths, corpus),
         weights AS (SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
                     FROM counts, corpus GROUP BY term, n_documents),
         asked AS (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark),
         scores AS (SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
                    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN factors USING (doc_id)
                    GROUP BY ALL HAVING score > 0)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores QUALIFY rank <= 10"""

HARD_NEGATIVES_SQL = """
    WITH usable AS (SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
                    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
         scores AS (SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
                           list_dot_product(anchor.vector, other.vector)::BIGINT AS score
                    FROM usable AS anchor, usable AS other
                    WHERE anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id),
         positives AS (SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE is_alike
                       QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, positive_id,
           (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scores USING (anchor_id)
    WHERE NOT is_alike AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score QUALIFY rank <= 5"""
