"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the document columns. Usage::

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--records RECORDS_DIR]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from landloom.llm import mixing, near_duplicates, packing, records, repeats, toxicity
from landloom.llm.queries import (
    IS_HOLDOUT,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    WORD_TOKENIZER,
)
from landloom.llm.tables import read_corpus_table
from landloom.llm.tokenizing import resolve_tokenizer_path
from landloom.runtime import build_session, materialize_and_clean_up
from landloom.sources.releases import publish

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, which is costly at Spark's 64 MB default.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on non-holdout labels and drop documents scoring 0.7 or more.

    Each row is scored on its full text only, with null treated as empty. Retained rows are
    unchanged, so null ids, duplicate ids and extra columns pass through. Empty input produces
    empty output.
    """
    _configure_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(f"NOT {IS_HOLDOUT}")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by five-word shingle similarity >= 0.8.

    Full texts are compared; null texts and texts without words are always kept. Rows with a null
    id are dropped, and duplicate ids resolve to the row whose text sorts last. Extra columns pass
    through, and empty input produces empty output.
    """
    _configure_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of substrings of 100 bytes or more and recompute ``n_chars``.

    Documents that lose all their text are dropped. Texts that were already empty or null are kept,
    with ``n_chars`` 0 or null. Ids and extra columns are handled as in
    :func:`drop_near_duplicates`, and empty input produces empty output.
    """
    _configure_arrow_batch_size(spark)
    deduplicated = repeats.deduplicate_substrings(docs, min_bytes=100)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow round-robin weights of 1, 2, 3.

    The null source sorts last, and null text counts as zero words. Sources without words produce
    no rows. Rows with the same id and source, including nulls, get the same number of copies, at
    most three each. Extra columns pass through, and empty input produces empty output.
    """
    sizes = mixing.source_sizes(docs, mixing.word_count("text"))
    rates = mixing.repetition_rates(
        mixing.assign_weights_round_robin(sizes, SOURCE_WEIGHTS)
    )
    return mixing.resample_documents(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy and assign its chunks to positions in training sequences.

    Every row is packed regardless of its id. Null or empty text becomes one chunk containing the
    end token, and long text is split. Extra columns are dropped, and empty input yields no chunks.
    """
    _configure_arrow_batch_size(spark)
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream, (name, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder that gets a release with the table sequences"
    )
    parser.add_argument(
        "--records", help="new folder that gets them as binary records too"
    )
    args = parser.parse_args()
    sequences = packing.assemble_sequences(run(build_session(), args.data_dir))
    release = publish(args.output_dir, {"sequences": sequences})
    if args.records:
        records.write_sequences(release.read("sequences"), args.records)
    print(release.path)


if __name__ == "__main__":
    main()
