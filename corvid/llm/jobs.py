"""Ready-made jobs over the tables of a corpus folder: each takes (spark, data_dir) and returns a DataFrame.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url).  Vocabulary files are taken from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.collocations import mine_collocations
from corvid.llm.embedding_dedup import near_duplicate_vectors
from corvid.llm.exact_topk import build_index, search
from corvid.llm.host_reputation import Rule, judge_urls
from corvid.llm.language_id import identify_language, train_language_model
from corvid.llm.line_dedup import drop_repeated_lines
from corvid.llm.mixing import cyclic_weights, mix_sources
from corvid.llm.packing import pack_documents
from corvid.llm.quality import score_quality, train_quality_model
from corvid.llm.simhash import near_duplicates
from corvid.llm.token_store import read_tokens, write_tokens
from corvid.session import work_path

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
URL_RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of training."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other vectors, exactly, for every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of at least 0.9."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by rule, else by its host's reputation."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = _table(spark, data_dir, "documents")
    mix = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.5, max_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "finish")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to a token store and reads them back."""
    path = work_path(spark, "token-store")
    write_tokens(_table(spark, data_dir, "documents"), path, _vocabulary(BYTE_VOCABULARY), end_id=0)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").filter(~held_out())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                         "n_passages", "top_passage")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    copies = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return copies.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), _vocabulary(WORD_VOCABULARY), end_id=2, length=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, their text without lines that occur earlier in the corpus."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together most, for each language."""
    return mine_collocations(_table(spark, data_dir, "documents"), max_words=3, min_count=10, absorb_share=0.5, top=2000)
