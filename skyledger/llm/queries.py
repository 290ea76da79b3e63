"""The operators applied to a folder of tables: each job takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.collocations import collocations
from skyledger.llm.common import new_folder, stage
from skyledger.llm.hilbert import hilbert_shards
from skyledger.llm.html_text import main_texts
from skyledger.llm.languages import learned_languages, predicted_languages
from skyledger.llm.mixing import mixed_documents, topic_words, with_topic
from skyledger.llm.nearest import nearest_neighbours
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import judged_documents
from skyledger.llm.repeats import repeated_runs
from skyledger.llm.simhash import near_duplicates
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.warc import captures, read_archives, sha1_base32, write_archives


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files and read them back: a checksum of each document's ids."""
    folder = new_folder(spark, "token-files")
    write_token_files(_read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    packed = pack_documents(_read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of three-word shingles differ in at most three bits."""
    return near_duplicates(_read(spark, source_dir, "documents"), words=3, radius=3)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure every document and judge it by its repetition and by the lines its source repeats."""
    judged = judged_documents(_read(spark, source_dir, "documents"), host="source")
    return judged.drop("removed_lines", "_host", "_key")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rake all documents to tempered source, language and topic shares: each one's probability and draw."""
    docs = _read(spark, source_dir, "documents")
    mixed = mixed_documents(with_topic(docs, topic_words(docs)))
    return mixed.drop("text", "n_chars")


def hilbert_sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents out to 40 shards along the Hilbert curve over source, language and id."""
    sharded = hilbert_shards(_read(spark, source_dir, "documents"), ["source", "lang", "doc_id"], shards=40)
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang",
    )


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and assemble each page's capture."""
    folder = new_folder(spark, "warc")
    write_archives(_read(spark, source_dir, "pages"), folder)
    response, payload = F.col("response"), F.col("response.payload")
    read = captures(read_archives(spark, folder)).select(
        "record_id",
        F.regexp_extract(F.col("metadata")[0]["payload"], r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        F.octet_length(payload).cast("long").alias("_bytes"), sha1_base32(payload).alias("_digest"),
        response["record_type"].alias("record_type"), response["refers_to"].alias("_refers_to"),
        response["target_uri"].alias("url"), F.size("requests").alias("n_requests"),
    )
    read = stage(read, "captures")
    # A revisit's payload is that of the response it refers to.
    responses, revisits = read.filter("record_type = 'response'"), read.filter("record_type = 'revisit'")
    full = responses.select(
        F.col("record_id").alias("_refers_to"), F.col("page_id").alias("refers_to"), "_bytes", "_digest"
    ).dropDuplicates(["_refers_to"])
    resolved = revisits.drop("_bytes", "_digest").join(full, "_refers_to", "left")
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(resolved).select(
        "page_id", F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest"),
        "record_type", "refers_to", "url", "n_requests",
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return main_texts(_read(spark, source_dir, "pages"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours, among all embeddings, of every one whose id is divisible by 20."""
    vectors = _read(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that belong together most."""
    return collocations(_read(spark, source_dir, "documents"), least=10, inside_percent=50, top=2000)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of all documents, having learned from the labels of three quarters of them."""
    docs = _read(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = learned_languages(docs.filter(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return predicted_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the strongest of them, and digests of all and of the text without them."""
    found = repeated_runs(docs, least_words=6, least_times=4)
    # The greatest length for its period; runs come by start and period, so the first of equal ones stays.
    stronger = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", nothing, lambda best, run: F.when(stronger(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
