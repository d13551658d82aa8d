"""Predefined queries that apply each corpus operator to a whole table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, monotonically_increasing_id

from landloom.llm import (
    mixing,
    multi_index,
    packing,
    records,
    segment_search,
    toxicity,
    whitening,
)
from landloom.llm.jaccard import jaccard_components
from landloom.llm.licenses import scan_licenses
from landloom.llm.near_duplicates import near_duplicate_groups
from landloom.llm.repeats import remove_repeats
from landloom.llm.tables import read_corpus_table
from landloom.llm.token_counts import count_tokens_by_section
from landloom.llm.tokenizing import resolve_tokenizer_path
from landloom.runtime import materialize, new_scratch_path, repartition_for_parsing

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)

IS_QUERY = "vec_id % 50 = 0"
IS_HOLDOUT = "crc32(string(doc_id)) % 3 = 1"

# DuckDB reference query for top_inner_products.
TOP_INNER_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, e.vec_id, list_inner_product(q.vector, e.vector)::BIGINT AS score
    FROM quantized q JOIN quantized e ON q.vec_id <> e.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# DuckDB reference query for ngram_components.
NGRAM_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), grams AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1 : i + 4], ' ')
    )) AS gram
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(gram) AS n FROM documents LEFT JOIN grams USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM grams JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (gram)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences and the CRC-32 of its ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, in total and per line."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens_by_section(documents, resolve_tokenizer_path(BYTE_TOKENIZER))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine for each vector id divisible by 50.

    The candidate count is tuned to a recall of 0.96 against a brute-force search on other rows.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(embeddings)
    n_candidates = multi_index.candidates_for_recall(
        index, index.entries.filter(f"NOT {IS_QUERY}")
    )
    return multi_index.search(index, index.entries.filter(IS_QUERY), n_candidates)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for ids divisible by 50, on vectors quantized to 1/256."""
    quantized = segment_search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), 256
    )
    return segment_search.exact_top_k(
        quantized, quantized.filter(IS_QUERY), whole_numbers=True
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on word bigrams."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT}")
    scored = toxicity.score_documents(documents, toxicity.train(documents, labels))
    return scored.selectExpr(
        "doc_id", f"{IS_HOLDOUT} AS held_out", "score", "predicted"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the standard license notices in each document, with their coverage and spans."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal stats and output hash."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    return remove_repeats(documents).selectExpr(
        "doc_id",
        f"length(kept) + {n_removed} AS n_bytes",
        f"{n_removed} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read them back and summarize each one."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-records")
    records.write_records(documents, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER))
    return records.read_records(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights 1, 2, 3 assigned round-robin.

    Every input row gets its own output row, even if its id is null or duplicated.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    size = mixing.word_count("text").alias("size")
    row_id = monotonically_increasing_id()
    doc_sizes = repartition_for_parsing(documents).select(
        row_id.alias("row"), "doc_id", "source", size
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = mixing.assign_weights_round_robin(
        mixing.source_sizes(doc_sizes, col("size")), SOURCE_WEIGHTS
    )
    rates = mixing.repetition_rates(sources)
    sampled = mixing.resample_documents(doc_sizes, rates).selectExpr(
        *doc_sizes.columns, "size AS taken"
    )
    zero_counts = doc_sizes.withColumn("taken", lit(0))
    totals = (
        sampled.union(zero_counts)
        .groupBy(*doc_sizes.columns)
        .agg(F.sum("taken").alias("taken"))
    )
    with_rates = mixing.join_rates(totals, rates)
    return with_rates.select("doc_id", "size", "source_size", "target", "taken")


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by an exact Jaccard similarity of at least 0.85 on 4-grams."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(documents, shingle_words=4, threshold=0.85)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project vectors, quantized to 1/256, onto the top four principal components at unit variance.

    ``deviation`` is null if it overflows a long; ``wide_deviation`` holds it in 38 digits.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = whitening.fit(embeddings, n_components=4, scale=256)
    exploded = whitening.whiten(embeddings, model).selectExpr(
        "*", "posexplode(whitened) AS (i, value)"
    )
    return exploded.select(
        "vec_id",
        expr("i + 1 AS component"),
        lit(model.n).cast("long").alias("n"),
        expr("try_cast(deviation AS long) AS deviation"),
        col("value").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("i")]
        .alias("explained"),
        lit(whitening.identity_error(model)).alias("identity_error"),
        exploded["deviation"].alias("wide_deviation"),
    )
