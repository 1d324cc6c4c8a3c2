"""Benchmark passages in training documents, through a positional inverted index.

The index posts every position of every word that a benchmark uses, under the
word. A window of consecutive benchmark words is searched from its rarest word:
that word's postings, moved by its place in the window, are intersected with
those of the next rarest. What remains is compared word by word with the text.
Common words are therefore never looked up on their own unless an item has
nothing else. The same postings also give proximity matches, for passages that
were edited: most of a passage's rarest words close together, in any order. All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.llm.terms import terms, terms_and_end
from shelfwise.sources.tables import read_table

WINDOW_WORDS = 10
# Proximity matches: of the NEAR_TERMS rarest words in a passage of PASSAGE_WORDS, NEAR_NEEDED must lie within about STRETCH_WORDS.
PASSAGE_WORDS = 20
NEAR_TERMS = 6
NEAR_NEEDED = 5
STRETCH_WORDS = 24


def positional_index(work: Workspace, docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Postings (doc_id, text_hash, term, position) of `docs`, stored; with `vocabulary` (term), of those words only.

    The empty term is posted once per document, at the position after the last
    word: its posting is the document's length.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), terms_and_end(F.col("text")).alias("words"))
    postings = words.select("doc_id", "text_hash", F.posexplode("words").alias("position", "term"))
    if vocabulary is not None:
        postings = postings.join(vocabulary, "term", "left_semi")
    return work.store(postings, "postings")


def _rarest_first(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """Windows of an item that share their two rarest words, as one search.

    A search has the two words and their places in the item, the window starts, and
    the `words` from the first start on: at most two windows long, however long the item is.
    """
    size, length = F.size("words"), F.least(F.size("words"), F.lit(window))
    words = items.select("item", size.alias("size"), length.alias("length"), F.posexplode("words").alias("place", "term")).join(frequencies, "term")
    starts = F.expr("sequence(greatest(place - length + 1, 0), least(place, size - length))")
    windows = (words.withColumn("start", F.explode(starts)).groupBy("item", "length", "start")
               .agg(F.array_sort(F.collect_list(F.struct("frequency", "place", "term"))).alias("ranked")))
    complete = windows.where(F.size("ranked") == F.col("length"))  # a word that no document has rules the window out
    first, second = F.col("ranked")[0], F.expr("ranked[if(size(ranked) > 1, 1, 0)]")
    spelled = F.transform("ranked", lambda word: F.struct(word["place"], word["term"]))
    return complete.groupBy("item", "length", first["term"].alias("first"), first["place"].alias("first_place"),
                            second["term"].alias("second"), second["place"].alias("second_place")).agg(
        F.sort_array(F.collect_set("start")).alias("starts"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(spelled)))).alias("spelled")
    ).withColumn("words", F.expr("transform(spelled, word -> word.term)")).drop("spelled")


def near_items(work: Workspace, texts: DataFrame, found: DataFrame, items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Distinct (id, text_hash, item): documents that have most of the rarest words of an item's passage close together.

    An item is cut into passages of PASSAGE_WORDS. A document matches one when
    NEAR_NEEDED of its NEAR_TERMS rarest words (ties by word) occur among
    2 * STRETCH_WORDS words that begin at a multiple of STRETCH_WORDS, which holds
    wherever they lie within STRETCH_WORDS of each other. So few may be missing that
    two of the very rarest are always there: their postings give the places to look at.
    """
    passages = items.select("item", F.posexplode("words").alias("place", "term")).select("item", F.floor(F.col("place") / PASSAGE_WORDS).alias("passage"), "term").distinct()
    rarest = F.row_number().over(Window.partitionBy("item", "passage").orderBy("frequency", "term"))
    marks = work.store(passages.join(frequencies, "term").withColumn("rank", rarest).where(F.col("rank") <= NEAR_TERMS), "marks")
    stretch = F.floor(F.col("position") / STRETCH_WORDS).cast("int")
    first = marks.where(F.col("rank") <= NEAR_TERMS - NEAR_NEEDED + 2)
    placed = found.join(first, "term").select("id", "text_hash", "item", "passage", "rank", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    together = placed.groupBy("id", "text_hash", "item", "passage", "stretch").agg(F.bit_or(F.expr("shiftleft(1, rank)")).alias("ranks"))
    places = work.store(together.where(F.bit_count("ranks") >= 2).drop("ranks"), "near-places")
    rare = work.store(marks.groupBy("item", "passage").agg(F.collect_set("term").alias("rare")).where(F.size("rare") >= NEAR_NEEDED), "rare-words")
    words = _words_of(texts, work.store(places.select("id", "text_hash").distinct(), "near-documents"))
    looked_at = words.join(places.join(rare, ["item", "passage"]), ["id", "text_hash"])
    held = F.expr(f"array_intersect(slice(text_words, greatest(stretch, 0) * {STRETCH_WORDS} + 1, if(stretch < 0, {STRETCH_WORDS}, {2 * STRETCH_WORDS})), rare)")
    return looked_at.where(F.size(held) >= NEAR_NEEDED).select("id", "text_hash", "item").distinct()


def _words_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The words of the texts (id, text_hash, text) that `keys` names."""
    return texts.join(keys, ["id", "text_hash"], "left_semi").select("id", "text_hash", terms(F.col("text")).alias("text_words"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, proximity: bool = True) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near.

    A word is hit when it lies in a run of `window` consecutive words that some
    benchmark item (item_id, text) has too; an item of fewer words counts as a
    whole. `n_items` counts the items found, and `items_sha256` is the hash of
    their ids, sorted as strings and joined by commas. `n_near` counts the items
    with a proximity match (see `near_items`), which edited passages have too; it
    plays no part in `contaminated`, and is null without `proximity`. Null and empty
    texts have no words on either side. Repeated rows each give a row; an item
    without an id marks words but is not counted. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    distinct = benchmark.select(F.col("item_id").cast("string"), terms(F.col("text").cast("string")).alias("words")).distinct()
    items = work.store(distinct.where(F.size("words") > 0).withColumn("item", F.monotonically_increasing_id()), "items")
    ends = docs.sparkSession.createDataFrame([("",)], "term string")
    vocabulary = work.store(items.select(F.explode("words").alias("term")).unionByName(ends).distinct(), "vocabulary")
    postings = positional_index(work, docs, vocabulary)
    # Equal texts have equal results, so (id, text hash) identifies them even where ids repeat or are missing.
    key = [F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_hash"]
    found = postings.where("term <> ''").select(*key, "term", "position")
    frequencies = work.store(found.groupBy("term").agg(F.count("*").alias("frequency")), "frequencies")
    searches = work.store(_rarest_first(items, frequencies, window), "searches")

    first = found.join(searches, found["term"] == searches["first"]).select(
        "id", "text_hash", "item", "words", "length", "starts", "second", (F.col("position") - F.col("first_place")).alias("shift"), "second_place")
    seconds = work.store(searches.select(F.col("second").alias("term")).distinct(), "second-terms")
    second = found.join(seconds, "term", "left_semi").select("id", "text_hash", F.col("term").alias("second"), F.col("position").alias("second_position"))
    both = first.withColumn("second_position", F.col("shift") + F.col("second_place")).join(second, ["id", "text_hash", "second", "second_position"], "left_semi")
    candidates = work.store(both.select("id", "text_hash", "item", "words", "length", "starts", "shift"), "candidates")

    named = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    compared = _words_of(named, work.store(candidates.select("id", "text_hash").distinct(), "candidate-documents")).join(candidates, ["id", "text_hash"]).where("shift + starts[size(starts) - 1] >= 0").withColumn("matched", F.expr(
        "filter(starts, s -> shift + s >= 0 AND slice(text_words, shift + s + 1, length) = slice(words, s - starts[0] + 1, length))"))
    covered = F.expr("array_distinct(flatten(transform(matched, s -> sequence(shift + s, shift + s + length - 1))))")
    hits = work.store(compared.where(F.size("matched") > 0).select("id", "text_hash", "item", F.explode(covered).alias("position")).distinct(), "hits")
    names = items.select("item", "item_id")
    words_hit = hits.groupBy("id", "text_hash").agg(F.count_distinct("position").alias("n_hit"))
    items_hit = hits.select("id", "text_hash", "item").distinct().join(names, "item").groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    per_text = words_hit.join(items_hit, ["id", "text_hash"])

    lengths = postings.where("term = ''").select("doc_id", *key, F.col("position").cast("long").alias("n_words"))
    judged = lengths.join(per_text, ["id", "text_hash"], "left")
    near = F.lit(None).cast("long")
    if proximity:
        close = near_items(work, named, found, items, frequencies).join(names, "item").groupBy("id", "text_hash").agg(F.count_distinct("item_id").alias("near"))
        judged, near = judged.join(close, ["id", "text_hash"], "left"), F.coalesce("near", F.lit(0))
    return judged.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), near.alias("n_near"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole document table."""
    return contamination(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
