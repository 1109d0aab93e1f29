"""The operators applied to the tables of a folder, each over its whole table.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet``, ``labels.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from tidemark.llm import chat, conversation_repair, decontamination, licenses, packing, quality_model, quality_rules, ranking, simhash, token_files, toxicity, url_rules
from tidemark.sources.store import new_run_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_rules_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its plain counts, its distances to its language, and the verdict."""
    docs = _table(spark, source_dir, "documents")
    verdict = quality_rules.judged(quality_rules.fit_references(docs))
    return docs.select("doc_id", verdict.alias("judged")).select("doc_id", "judged.*")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def test_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the number of its words inside passages of the test set, and whose passages."""
    items = decontamination.store_items(_table(spark, source_dir, "benchmark"))
    docs = _table(spark, source_dir, "documents").select("doc_id", decontamination.matches(items).alias("found"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return docs.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


#: Phases of training for sources that fade out, stay, and grow; their means are the sources' weights.
SCHEDULES = ((7.5, 5.0, 2.5), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
MIXTURE_SHARE = 1.5


def source_schedules(docs: DataFrame) -> DataFrame:
    """Deals the three schedules to the sources in turn, in alphabetical order with null last."""
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(SCHEDULES)
    choices = F.array(*(F.array(*map(F.lit, schedule)) for schedule in SCHEDULES))
    return docs.select("source").distinct().select("source", F.get(choices, place).alias("schedule"))


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written to token files in the order of their ids, and read back from them."""
    docs = _table(spark, source_dir, "documents")
    files = token_files.write_token_files(docs, new_run_folder(spark, "tokens"), word_tokenizer(), end_id=1, order=["doc_id"])
    return token_files.read_token_files(files).select(F.col("id").cast("bigint").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def chat_report(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, with digests of what can be read back from it."""
    formatted = chat.rendered(chat.final_messages(chat.events_of_turns(turns)))
    read = formatted.withColumn("turns", chat.read_back(F.col("formatted")))
    spoken = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda span: chat.unescaped(F.substring("formatted", span["start"] + 1, span["end"] - span["start"])))
    read = read.withColumn("learned", F.array_join(learned, ""))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


#: Crawl rules by host and path; the longest that fits a URL wins.
CRAWL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host and path, the crawl rule that fits it, and whether it may be crawled."""
    rules = [url_rules.prefix_rule(*rule) for rule in CRAWL_RULES] + [url_rules.word_rule(word) for word in url_rules.UNWANTED_WORDS.split()]
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    judged = url_rules.judged_pages(pages, url_rules.rule_table(spark, rules))
    return judged.select("page.page_id", url_rules.host_of("page.url").alias("host"), url_rules.path_of("page.url").alias("path"), "judged.*")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its licences: short phrases, counted and placed, and longer notices."""
    found = licenses.scanned(_table(spark, source_dir, "documents"), licenses.PHRASES + licenses.NOTICES)
    phrases = F.slice("places", 1, len(licenses.PHRASES))
    starts = F.flatten(F.transform(phrases, lambda place: place["starts"]))
    labels = lambda places: F.array_join(
        F.array_sort(F.array_distinct(F.transform(F.filter(places, lambda place: F.size(place["starts"]) > 0), lambda place: place["label"]))), ","
    )
    return found.withColumn("starts", starts).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"),
        F.array_max("starts").cast("bigint").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.array_max(F.transform("places", lambda place: place["score"])).alias("score"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document scored for quality by a model that never saw the held-out third of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labelled = docs.where(~held_out).join(_table(spark, source_dir, "labels").select("doc_id", "quality"), "doc_id")
    score = quality_model.quality_score(quality_model.fit_on(labelled, "text", "quality"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its probabilities of being poor and of being toxic, in this order of the chain."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = toxicity.fit_chain(docs.join(labels, "doc_id"), ["poor", "toxic"])
    scored = docs.select("doc_id", toxicity.category_probabilities(chain).alias("chances"))
    poor, toxic = F.col("chances")[0], F.col("chances")[1]
    return scored.select("doc_id", toxic.alias("score"), (toxic >= 0.5).alias("toxic"), poor.alias("poor_score"))


def packing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document, where it lies in its sequence, and a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.packed(_table(spark, source_dir, "documents"), tokenizer, end_id=1)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("document_tokens").alias("doc_tokens"),
        F.col("sequence").alias("sequence_id"),
        "offset",
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations``, also of those without rows in ``turns``."""
    edits = conversation_repair.repaired(turns)
    found = edits.mapInArrow(conversation_repair.summaries, conversation_repair.summary_schema(edits))
    every = conversations.select("conv_id").distinct()
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    audit, digest = F.coalesce("audit", F.lit("")), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("conversation")), "left").select(
        "conv_id", *counts, audit.alias("audit"), digest.alias("repaired_sha256")
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each test item best."""
    found = ranking.ranked(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
