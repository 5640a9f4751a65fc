"""Queries that run the operators with production parameters on the tables in a data directory.

Each query takes ``(spark, data_dir)``. Queries expressible in SQL are followed by a constant with the DuckDB equivalent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import (
    bit_slices,
    line_frequency,
    mixing,
    packing,
    pii,
    repeated_spans,
    simhash,
    tokens,
    toxicity,
)
from pulselake.llm.pii_patterns import FIXED_KINDS
from pulselake.sources.files import size_bytes
from pulselake.sources.scratch import Scratch
from pulselake.sources.tables import SPLIT_BYTES, input_path

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (3, 1, 2)
QUERY_STRIDE = 50
# Below 0.5 to favour recall: training on toxic content costs more than dropping a harmless document.
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning only if it has too few file splits to use all cores."""
    path = input_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    needs_repartition = (
        len(df.inputFiles()) < parallelism
        and size_bytes(spark, path) < parallelism * SPLIT_BYTES
    )
    return df.repartition(parallelism) if needs_repartition else df


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences, with the CRC-32 of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_and_split(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Build a training mix 1.5 times the size of the corpus, with at most two copies of each document."""
    return mixing.mix_sources(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_passes=2,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return one row per chunk."""
    return packing_layout(read_corpus_table(spark, data_dir))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after removing its source's frequent lines."""
    quality = line_frequency.evaluate_document_quality(
        read_corpus_table(spark, data_dir)
    )
    return quality.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and return word counts and a digest of the remaining words."""
    deduplicated = repeated_spans.remove_repeated_spans(
        read_corpus_table(spark, data_dir), window_words=13
    )
    # Match any whitespace except a single space. The leading class avoids trying an alternation at every character.
    normalised_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
copied AS (SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_copy FROM windows),
marked AS (SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM copied)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by inner product, with vectors quantised to 1/256."""
    with Scratch(spark) as scratch:
        vectors = scratch.keep(
            bit_slices.quantise(
                spark.read.parquet(input_path(data_dir, "embeddings")), scale=256
            )
        )
        queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
        return bit_slices.search(bit_slices.build_index(vectors), queries, k=5)


TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % {QUERY_STRIDE} = 0 AND other.vec_id <> query.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the fixed-pattern matches."""
    docs = read_corpus_table(spark, data_dir)
    kinds = F.col("fixed_spans.kind")
    counts = {
        kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
        for kind in FIXED_KINDS
    }
    return pii.find_personal_data(docs, pii.fit_span_classifier(docs)).select(
        "document.doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(pii.format_spans(F.col("fixed_spans")), 256).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents using a classifier chain over two labels: spam (low quality), then toxicity."""
    docs = read_corpus_table(spark, data_dir)
    labels = spark.read.parquet(input_path(data_dir, "labels")).withColumn(
        "spam", 1 - F.col("quality")
    )
    return toxicity.score_documents(
        docs, toxicity.fit_chain(docs, labels, ["spam", "toxic"])
    ).select(
        "doc_id",
        (F.col("probability.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        F.col("probability.toxic").alias("toxic_probability"),
        F.col("probability.spam").alias("spam_probability"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = training_mix(read_corpus_table(spark, data_dir))
    return mix.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (mix.copies * mix.size).alias("taken"),
    )
