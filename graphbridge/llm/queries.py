"""Corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame.

The folder holds `documents.parquet` (doc_id, text, ...), `labels.parquet`,
`benchmark.parquet` and `conversations.parquet`, each a file or a folder of files.
Tokenizer files are looked up in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphbridge.functions.rows import number_rows
from graphbridge.llm import chat, decontamination, exact_dedup, mixing, ngram_trie, packing, periodic_runs, quality, repeats, simhash, spelling, token_codes, token_counts
from graphbridge.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into 1024-token sequences; one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All token ids written as addressable codes and read back; per document its place, length and checksum."""
    path = fresh_path(spark, "token-codes")
    token_codes.write_token_blocks(_table(spark, sf_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_codes.read_token_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.count_section_tokens(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text but for white space."""
    groups = exact_dedup.duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is of good quality; a fifth of the documents teach nothing."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.fit(docs, labels.where(_fold("doc_id", 5) != 0), "quality")
    scored = quality.score_documents(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def formatted_digests(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what is read back from the result."""
    done = chat.format_conversations(turns)
    read = done.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("segments")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), exact_dedup.sha256_of(told).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), exact_dedup.sha256_of(F.col("loss")).alias("loss_sha256"), "formatted_chars",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex and the smallest doc_id of its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose word shingles it holds by four fifths or more."""
    found = decontamination.find_contained(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", "shared", "item_shingles", "containment")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every whole text under a trigram model that never saw a seventh of them."""
    docs = _table(spark, sf_dir, "documents")
    held_out = _fold("doc_id", 7) == 2
    model = ngram_trie.train(docs.where(~held_out))
    scored = ngram_trie.score_texts(docs, model, keep=[F.col("doc_id"), held_out.alias("held_out")])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    cut = repeats.remove_repeats(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix takes from each document when its sources weigh 1, 2, 3 and so on again, in order of name."""
    docs = _table(spark, sf_dir, "documents")
    named = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weights = named.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))
    return mixing.mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken")


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of each document, and digests of all its runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    found = found.withColumn("best", F.when(F.size("runs") > 0, best))
    told = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(told, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def variant_groups(docs: DataFrame) -> DataFrame:
    """Words of five letters or more that occur three times, each with its more frequent spelling and how many words are near."""
    words = spelling.count_words(docs).where(F.char_length("word") >= 5)
    words = words.groupBy("word").agg(F.sum("n").alias("n")).where("n >= 3")
    return spelling.group_variants(words)
