"""Whole-table jobs: each reads the tables under a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.chat import learned_text, read_turns
from tradelake.llm.decontaminate import find_passages
from tradelake.llm.exact_duplicates import duplicate_groups
from tradelake.llm.expressions import text_length
from tradelake.llm.language import held_out, learn_languages, predict_language
from tradelake.llm.near_duplicates import near_duplicates
from tradelake.llm.packing import pack_documents
from tradelake.llm.periodic_runs import find_runs
from tradelake.llm.quality import judge_quality
from tradelake.llm.secrets import KINDS, describe_spans, find_secrets
from tradelake.llm.token_counts import count_tokens
from tradelake.llm.token_files import read_token_files, write_token_files
from tradelake.llm.whitening import fit_whitening, whiten
from tradelake.session import load_table, scratch_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents: counts by kind, the spans, and a digest of those in
    known key formats."""
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    formats = F.filter(secrets, lambda s: s["kind"] != "entropy")
    return find_secrets(load_table(spark, root, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "entropy"),
        F.sha2(describe_spans(formats), 256).alias("base_sha256"),
        describe_spans(secrets).alias("spans"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of all documents, learned from three quarters of them."""
    documents = load_table(spark, root, "documents")
    tested = held_out(F.col("doc_id"))
    predicted = predict_language(documents, learn_languages(documents.filter(~tested)))
    return predicted.select("doc_id", tested.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for all documents."""
    return judge_quality(load_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_passages(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of all documents."""
    return count_tokens(load_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: turns, learned text, length."""
    turns = F.array_join(F.transform(
        F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    ), "")
    read = formatted.select(
        "conv_id", "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        text_length(F.col("learned")).alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        text_length(F.col("formatted")).alias("formatted_chars"),
    )


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as flat token files, in doc_id order, and read back."""
    folder = scratch_dir(spark, "tokens")
    documents = load_table(spark, root, "documents")
    write_token_files(
        documents, folder, tokenizer_file("byte_bpe_50k.json"), end_id=0, special_ids=True
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of all documents in training sequences of 2048 tokens."""
    return packed_pieces(load_table(spark, root, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens, with checksums for ids."""
    packed = pack_documents(
        documents, tokenizer_file("word_bpe_49k.json"), end_id=1, special_ids=True
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Shingles and group of near duplicates of all documents."""
    return near_duplicates(load_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings without gaps, whitened: a row for each of the first 32 components.

    Entries are counted in steps of 1/64. Vectors with a null, infinite or NaN entry are
    left out.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    vectors = load_table(spark, root, "embeddings").filter(
        F.col("embedding").isNotNull() & F.forall("embedding", finite)
    ).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 64) + F.lit(1_000_000).cast("long")
    ).alias("vector"))
    learned = fit_whitening(vectors)
    about = spark.createDataFrame(
        [(length, w.count, list(w.explained), w.identity_error) for length, w in learned.items()],
        "length long, n long, explained array<double>, identity_error double",
    )
    return (
        whiten(vectors, learned).join(F.broadcast(about), "length")  # a row for each length
        .select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
            "part.whitened", "part.explained", "identity_error",
        )
    )


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the one that stays of those with an equal text."""
    return duplicate_groups(load_table(spark, root, "documents"))


def described_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs in each text, its longest run, and digests of all runs and
    of the text with them collapsed."""
    lines = F.transform(F.col("runs"), lambda r: F.concat_ws(",", *(
        r[name].cast("string") for name in ("start", "length", "period")
    )))
    longest = F.array_max(F.transform(
        F.col("runs"), lambda r: F.struct(
            r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
        )
    ))
    found = find_runs(documents).withColumn("longest", longest)
    length, start, period = (F.col(f"longest.{name}") for name in ("length", "start", "period"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
