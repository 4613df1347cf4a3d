"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages but the last filter rows and leave the columns unchanged.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py TABLES DESTINATION
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbstream.llm.decontamination import drop_contaminated
from kerbstream.llm.documents import read_table
from kerbstream.llm.encoder import Encoder, get_vocabulary_path
from kerbstream.llm.exact_dedup import drop_exact_duplicates
from kerbstream.llm.jaccard_join import JaccardJoin
from kerbstream.llm.language_id import LanguageIdentifier
from kerbstream.llm.packing import pack_sequences, unpack_pieces
from kerbstream.llm.queries import VOCABULARY
from kerbstream.llm.tables import store, temporary_tables
from kerbstream.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the ``lang`` labels, then drop texts that match no known language, have no letters, or are null."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using a Jaccard similarity threshold of 0.75 on five-word shingles.

    Each group keeps one row with the lowest id (nulls last). Texts without words are always kept.
    """
    return JaccardJoin().drop_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing ten consecutive words of a benchmark item, or an entire shorter item. Keep null texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return each piece with its position and token ids."""
    return unpack_pieces(pack_sequences(docs, Encoder(get_vocabulary_path(VOCABULARY))))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_tables(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.destination)


if __name__ == "__main__":
    main()
