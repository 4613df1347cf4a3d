"""Jobs that run each operator with its production settings over a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``benchmark`` (item_id, text). Large output values are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
)

from kerbstream.llm import urls
from kerbstream.llm.class_lm import ClassLanguageModel
from kerbstream.llm.decontamination import find_contamination
from kerbstream.llm.documents import doc_id, held_out, read_table, text_or_empty
from kerbstream.llm.encoder import Encoder, get_vocabulary_path
from kerbstream.llm.exact_dedup import find_exact_duplicates
from kerbstream.llm.jaccard_join import JaccardJoin
from kerbstream.llm.language_id import LanguageIdentifier
from kerbstream.llm.license_scan import LicenseScanner
from kerbstream.llm.packing import pack_sequences, unpack_pieces
from kerbstream.llm.quality import QualityClassifier
from kerbstream.llm.tables import temporary_tables
from kerbstream.llm.token_files import read_token_files, write_token_files
from kerbstream.llm.url_filter import RuleMiner, classify_urls
from kerbstream.operators.lookups import Lookup
from kerbstream.storage import scratch_path

VOCABULARY = "byte_bpe_50k.json"
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
GOOD_SCORE = 0.3
URL_LIST = (
    urls.ListedRule(urls.ALLOW, "com", "/"),
    urls.ListedRule(urls.BLOCK, "example.com", "/en/"),
    urls.ListedRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.ListedRule(urls.BLOCK, "net", "/es/"),
    urls.ListedRule(urls.BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_LIST``, falling back to mined rules.

    Rules are mined from all pages with a known verdict. That verdict comes from the list, or else from
    the label matching the page id, where a toxic or low-quality label means blocked.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    url = col("url")
    is_bad = F.max(greatest(col("toxic") == 1, col("quality") == 0))
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    is_blocklisted = (
        urls.match_listed_rules(urls.host(url), urls.path(url), URL_LIST)["verdict"]
        == urls.BLOCK
    )
    with temporary_tables(spark) as materialise:
        labelled = Lookup(labels, "doc_id", "is_bad", keep=materialise).enrich(
            pages, "page_id", "is_bad"
        )
        rules = RuleMiner().mine(
            labelled.withColumn("blocked", coalesce(is_blocklisted, "is_bad"))
        )
    return classify_urls(pages, URL_LIST, rules)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    identifier = LanguageIdentifier.fit(docs.where(~held_out(CLASSIFIER_FOLDS)))
    predictions = docs.select(
        doc_id(),
        held_out(CLASSIFIER_FOLDS),
        identifier.identify(text_or_empty()).alias("verdict"),
    )
    return predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication, with a digest of its normalised text."""
    return find_exact_duplicates(
        read_table(spark, sf_dir, "documents"),
        {"text_sha256": lambda text: sha2(text, 256)},
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the licence notices in each document."""
    return LicenseScanner().scan(read_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return JaccardJoin().components(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and list each piece with a checksum of its packed token ids."""
    sequences = pack_sequences(
        read_table(spark, sf_dir, "documents"), Encoder(get_vocabulary_path(VOCABULARY))
    )
    return unpack_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on the documents that are not ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    model = ClassLanguageModel.fit(docs.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels that are not ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    classifier = QualityClassifier.fit(
        docs, read_table(spark, sf_dir, "labels").where(~held_out(CLASSIFIER_FOLDS))
    )
    scored = docs.select(
        doc_id(),
        held_out(CLASSIFIER_FOLDS),
        classifier.score(text_or_empty()).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= GOOD_SCORE).cast("int"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files under the checkpoint directory, then read them back and list them."""
    output_dir = str(scratch_path(spark))
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        Encoder(get_vocabulary_path(VOCABULARY)),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
