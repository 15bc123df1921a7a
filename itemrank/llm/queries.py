"""Queries that run each corpus operator with its production settings on a folder of ``<table>.parquet`` tables.

Where a result can be expressed in SQL, an equivalent DuckDB reference query is defined next to the function, and
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrank.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
)
from itemrank.llm.frames import configure_session

SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold`` out of ``num_folds``.

    Folds are assigned by the CRC32 of the id, so other tools can reproduce them. A null id belongs to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def fit_language_classifier(documents: DataFrame) -> mixing.DomainClassifier:
    """Train a domain classifier using the documents' language labels as domains."""
    return mixing.train_classifier(
        documents.select("doc_id", "text", F.col("lang").alias("domain"))
    )


def shard_manifest(docs: DataFrame) -> DataFrame:
    """Build a manifest of each document's checksum and its assignment across ``SHARDS`` shards.

    ``law`` names the guarantee readers can rely on: shards are balanced by size in bytes. Assignments are not stable
    when a shard is added, so ``grown_shard`` is always null.
    """
    guarantee = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    df = sharding.assign_shards(docs, SHARDS)
    return df.select(
        "doc_id",
        "size",
        "text_crc32",
        guarantee,
        "shard",
        "slot",
        grown_shard,
        "tokens",
        "text_hash",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items contained in each document, with the match position and number of changed words."""
    return decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document sampling rates that weight languages and sources by the square root of their token counts."""
    documents = table(spark, folder, "documents")
    return mixing.compute_mixing_rates(documents, fit_language_classifier(documents))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence and matching passages for each document that declares one."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the weighted vote of the quality rules."""
    return quality_rules.score_documents(table(spark, folder, "documents"))


QUALITY_BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score, holding out a third of the labels to measure accuracy."""
    held_out = in_fold(1, 3)
    labels_df = table(spark, folder, "labels").filter(~held_out)
    scored_df = quality_classifier.score_quality(
        table(spark, folder, "documents"), labels_df
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in at least ten documents and return each document's line counts and cleaned text hash."""
    deduped_df = line_dedup.dedup_corpus(
        table(spark, folder, "documents"), min_documents=10
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS common FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shard and slot assigned to each document."""
    return shard_manifest(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    documents = table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions_df = language_id.identify_language(
        documents, language_id.train(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and link count at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join.find_similarity_components(
        table(spark, folder, "documents"), words=5, percent=80
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= total
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner FROM shared
    JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
