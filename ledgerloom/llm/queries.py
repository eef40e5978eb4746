"""Predefined corpus queries over a directory containing `documents.parquet` and `pages.parquet`.

Each query takes `(spark, data_dir)` and applies one operator to a whole table. Tokenizer files are
loaded from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    language,
    lines,
    packing,
    pieces,
    quality,
    simhash,
    urls,
    warc,
)
from ledgerloom.llm.merge_dropout import BpeModel
from ledgerloom.llm.runtime import keep, configure_arrow_batch_size
from ledgerloom.queries.snapshot import RUN_TIME
from ledgerloom.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

URL_RULES = (
    ("site", "org/", "allow"),
    ("site", "example.org/es/", "block"),
    ("site", "example.org/en/1", "block"),
    ("site", "com/fr/", "allow"),
    ("site", "com/de/", "block"),
    *(("pattern", pattern, "block") for pattern in urls.UNWANTED_PATTERNS),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {name}."
        )
    return os.path.join(directory, name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 3 links)."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and report duplicate blocks of 3 or more lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the matching site `rule` or, if none, the block `pattern`."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = urls.apply_url_rules(pages, urls.build_rule_table(spark, URL_RULES))
    site, pattern = (
        F.when(F.col("rule_kind") == kind, F.col("rule")) for kind in urls.KINDS
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, filter result, quality score and failed rules."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality", "objections"
    )


def dropout_pieces(
    spark: SparkSession, data_dir: str, seed: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with 10% BPE dropout and report whether the round trip is lossless."""
    model = BpeModel(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = pieces.encode_pieces(
        read_table(spark, data_dir, "documents"), model, 0.1, seed
    )
    return pieces.decode_pieces(encoded, model).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("bigint").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("is_lossless"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in a new folder below `spark.checkpoint.dir`, and list what reads back."""
    path = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path, RUN_TIME)
    size = F.length("payload").cast("bigint")
    records = keep(
        warc.read_warc(spark, path).withColumn("payload_bytes", size).drop("payload")
    )
    refers_to = F.col("original_id").alias("refers_to")
    return warc.resolve_revisits(records, ["payload_bytes"]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    filters = language.fit_language_filters(docs.filter(~F.col("held_out")))
    return language.with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 4,096-token sequences and the CRC-32 of its ids."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece with its `ids` and their checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    packed = packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
