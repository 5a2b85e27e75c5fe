"""Corpus jobs: each reads its tables from a folder of Parquet tables and applies one operator to all rows."""

from __future__ import annotations

import json
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlbase.llm import alignment, language_id, licences, quality, token_files, toxicity, warc
from crawlbase.llm.near_duplicates import near_duplicates
from crawlbase.llm.neighbours import nearest
from crawlbase.llm.packing import pack_documents
from crawlbase.llm.sentencepiece_ids import encode_documents
from crawlbase.llm.text import remainder
from crawlbase.llm.tokens import byte_level_encoder, word_end_encoder
from crawlbase.session import new_output_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; the rest are marked ``held_out``."""
    docs = _read(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of the labelled ones; the rest are ``held_out``."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 0
    labels = _read(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    # Labels grow with the documents, so they are joined in the same way at every size.
    model = toxicity.fit(docs.join(labels.hint("merge"), "doc_id"))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    docs = _read(spark, folder, "documents")
    return quality.judge(docs, quality.fit(_read(spark, folder, "labels"), docs))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to: windows of three words, 85 hundredths in common."""
    return near_duplicates(_read(spark, folder, "documents"), size=3, percent=85)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 byte-level tokens."""
    encoder = partial(byte_level_encoder, tokenizer_definition("byte_bpe_50k.json"))
    return pack_documents(_read(spark, folder, "documents"), encoder, end_id=0, capacity=2048)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to Huffman-coded files in order of doc_id, and list what the files hold."""
    definition = tokenizer_definition("word_bpe_49k.json")
    vocabulary = len(json.loads(definition)["model"]["vocab"])
    tokens = token_files.tokenize(_read(spark, folder, "documents"), partial(word_end_encoder, definition), 1,
                                  new_output_dir(spark, "token-ids"))
    files = token_files.write_token_files(tokens, vocabulary, new_output_dir(spark, "token-files"))
    return token_files.read_token_files(files)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence that each document is, and those that its lines state."""
    return licences.scan(_read(spark, folder, "documents"), licences.known_licences(spark))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads as revisits, and list the records read back."""
    return warc.read_archives(warc.write_archives(_read(spark, folder, "pages"), new_output_dir(spark, "warc")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_model(name: str, folder: str | None = None) -> bytes:
    """A SentencePiece model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(_read(spark, folder, "documents"), piece_model("piece_bpe_32k.model"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its SentencePiece tokens."""
    return alignment.align(_read(spark, folder, "documents"),
                           partial(alignment.byte_level_side, tokenizer_definition("byte_bpe_50k.json")),
                           partial(alignment.sentencepiece_side, piece_model("piece_bpe_32k.model")))


LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters whose language is recognised; learnt from the documents given."""
    return language_id.keep_identified(docs, language_id.fit(docs), LEAST_LANGUAGE_SCORE)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the labels of the folder."""
    return quality.keep_good(docs, quality.fit(_read(spark, folder, "labels"), docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Rows are told apart by id and text, so different texts under one id all stay.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    kept = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_row"))
    return keyed.join(kept.distinct(), "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(docs.columns)


def pack_kept_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the documents lies in training sequences of 2,048 byte-level tokens."""
    encoder = partial(byte_level_encoder, tokenizer_definition("byte_bpe_50k.json"))
    return pack_documents(docs, encoder)
