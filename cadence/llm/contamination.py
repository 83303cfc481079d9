"""Benchmark passages in training documents, found with a distributed positional inverted index.

The index keeps a posting (term, document, position) for every training word that some
benchmark item has. A run of words is looked up from its two rarest terms: their
postings, each less its offset in the item, meet where the run may lie. The alignments
that are left are compared with the postings of all the item's terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.workspace import Workspace, sent_if_small

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words of a text column, with A-Z in lower case; parts at its ends may be empty."""
    lower = F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return F.split(lower, _SEPARATORS)


@dataclass
class PositionalIndex:
    """``items`` (item, item_id, offset, term, n_words) and ``postings`` (term, doc_id, position)."""

    items: DataFrame
    postings: DataFrame
    space: Workspace


def build_index(docs: DataFrame, benchmark: DataFrame) -> PositionalIndex:
    """Index the words of ``docs`` (doc_id, text) that items of ``benchmark`` (item_id, text) have.

    No search can ask for other words. Rows with the same doc_id share their postings;
    a row without doc_id has none. Null and empty texts have no words.
    """
    space = Workspace(docs.sparkSession, "contamination")
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    said = F.filter(words("text"), lambda w: w != "")
    spoken = space.store(
        texts.select(F.xxhash64("item_id", "text").alias("item"), "item_id", said.alias("words"))
        .select("item", "item_id", F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "word")),
        "spoken",
    )
    terms = space.store(spoken.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    terms = sent_if_small(terms)
    items = space.store(spoken.join(terms, "word").drop("word"), "items")
    postings = space.store(
        docs.where("doc_id is not null")
        .select("doc_id", F.posexplode(words("text")).alias("position", "word"))
        .join(terms, "word")
        .select("term", "doc_id", "position"),
        "postings",
    )
    return PositionalIndex(items, postings, space)


def _rare_pairs(index: PositionalIndex, length: int) -> DataFrame:
    """For each run of ``length`` words of an item, its two rarest terms and their offsets."""
    counts = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    known = index.items.join(counts, "term", "left").select("item", "n_words", "offset", "term", F.coalesce("n", F.lit(0)).alias("n"))
    starts = F.sequence(F.greatest(F.col("offset") - (length - 1), F.lit(0)), F.least("offset", F.greatest(F.col("n_words") - length, F.lit(0))))
    return (
        known.select("item", F.explode(starts).alias("start"), F.struct("n", "term", "offset").alias("word"))
        .groupBy("item", "start")
        .agg(F.slice(F.sort_array(F.collect_list("word")), 1, 2).alias("rare"))
        .where("rare[0].n > 0")
        .select(
            "item", F.col("rare")[0]["term"].alias("term"), F.col("rare")[0]["offset"].alias("offset"),
            F.coalesce(F.try_element_at("rare", F.lit(2)), F.col("rare")[0]).alias("other"),
        )
        .select("item", "term", "offset", F.col("other.term").alias("term_2"), (F.col("other.offset") - F.col("offset")).alias("ahead"))
        .distinct()
    )


def phrase_matches(index: PositionalIndex, length: int = 10) -> DataFrame:
    """Exact runs of at least ``length`` item words: ``doc_id``, ``item_id``, ``position`` in the document, ``n_words``.

    An item of fewer words matches whole. Each run is as long as it can be.
    """
    space, postings = index.space, index.postings
    pairs = space.store(_rare_pairs(index, length), "pairs")
    first = postings.join(sent_if_small(pairs), "term").select(
        "doc_id", "item", F.col("term_2").alias("term"), (F.col("position") + F.col("ahead")).alias("position"),
        (F.col("position") - F.col("offset")).alias("shift"),
    )
    second = postings.join(sent_if_small(space.store(pairs.select(F.col("term_2").alias("term")).distinct(), "second")), "term", "left_semi")
    aligned = space.store(
        first.join(second, ["doc_id", "position", "term"], "left_semi").select("doc_id", "item", "shift").distinct(), "aligned"
    )
    found_in = sent_if_small(space.store(aligned.select("doc_id").distinct(), "found-in"))
    expected = aligned.join(sent_if_small(index.items), "item").select(
        "doc_id", "item", "item_id", "shift", "n_words", "offset", "term", (F.col("shift") + F.col("offset")).alias("position")
    )
    held = expected.join(postings.join(found_in, "doc_id", "left_semi").distinct(), ["doc_id", "position", "term"])
    in_order = Window.partitionBy("doc_id", "item", "shift").orderBy("offset")
    return (
        held.withColumn("run", F.col("offset") - F.row_number().over(in_order))
        .groupBy("doc_id", "item", "item_id", "shift", "run")
        .agg(F.min("position").alias("position"), F.count(F.lit(1)).alias("n"), F.first("n_words").alias("of"))
        .where(F.col("n") >= F.least("of", F.lit(length)))
        .select("doc_id", "item_id", "position", F.col("n").alias("n_words"))
    )


def proximity_matches(index: PositionalIndex, span: int) -> DataFrame:
    """Documents that have all different terms of an item within ``span`` words after or before its rarest one.

    Returns ``doc_id``, ``item_id`` and the ``position`` of the rarest term.
    """
    counts = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    terms = index.items.select("item", "item_id", "term").distinct()
    rarest = (
        terms.join(counts, "term", "left").groupBy("item", "item_id")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("least"), F.count(F.lit(1)).alias("of"))
        .select("item", "item_id", "of", F.col("least.term").alias("term"))
    )
    block = F.floor(F.col("position") / span)
    near = F.explode(F.array(block - 1, block, block + 1)).alias("block")
    anchors = index.postings.join(rarest, "term").select("doc_id", "item", "item_id", "of", F.col("position").alias("at"), near)
    others = index.postings.withColumn("block", block).join(terms.select("item", "term"), "term")
    return (
        anchors.join(others, ["doc_id", "item", "block"])
        .where(F.abs(F.col("position") - F.col("at")) <= span)
        .groupBy("doc_id", "item_id", "item", F.col("at").alias("position"), "of")
        .agg(F.count_distinct("term").alias("n"))
        .where("n = of")
        .select("doc_id", "item_id", "position")
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` for every row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside exact matches of ``length`` item words or of a whole
    shorter item, ``items`` lists the ids of the items matched, as sorted strings. An item
    without an id counts as one without a name. Repeated rows are each returned.
    """
    index = build_index(docs.select("doc_id", "text"), benchmark)
    matches = index.space.store(phrase_matches(index, length), "matches")
    places = matches.select("doc_id", F.explode(F.expr("sequence(position, position + cast(n_words as int) - 1)")).alias("position"))
    hits = places.distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    items = matches.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("items"))
    found = index.space.finish(hits.join(items, "doc_id"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", n_words.alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
