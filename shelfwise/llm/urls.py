"""URL filter: host and path rules, and a character language model for the rest.

Accepted and rejected URLs teach two variable-order Markov models of characters.
They are told apart by words in host names that mark unwanted sites, or by the
rules alone. The labels and path segments that the rules themselves name are left
out everywhere: they would tell the rules apart, not good URLs from bad ones. A
character's probability after its longest known context is smoothed with those
after shorter ones (Witten-Bell). A URL without a rule gets the mean
difference of its characters' log-likelihoods under the two models, and is
allowed if that reaches a limit calibrated on labelled URLs that were kept out
of training. All steps are DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.llm.terms import fold_ascii
from shelfwise.sources.tables import read_table

# (host, path, verdict): a rule fits its host and all subdomains, for paths that start with its own.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

# Words by which host names give unwanted sites away: gambling, adult content, pills, loans, adverts and spam.
UNWANTED = """ads adserver adult bet bets betting bingo casino casinos escort gambling jackpot loan loans lottery payday pharmacy pills poker popunder porn sex slots
    spam tracker tracking viagra webcams xxx""".split()

# Characters of a run: the predicted one and its longest context.
ORDER = 5
# Share of allowed URLs, kept out of training, that the model may turn away.
LOST = 0.05


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without `://`."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return fold_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits columns host and path, and its verdict; null without one. `rules` is a hand-kept list."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):  # the longest is tried first
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def unruled_characters(rules: list[tuple[str, str, str]]) -> Column:
    """Host and path without the labels and segments that occur in `rules`."""
    named = sorted({part for host, path, _ in rules for part in [*host.split("."), *path.split("/")] if part})
    address = F.concat("host", "path")
    return F.regexp_replace(address, r"(?<=^|[./])(?:" + "|".join(map(re.escape, named)) + r")(?=$|[./])", "") if named else address


def count_runs(labelled: DataFrame) -> DataFrame:
    """How often each run of ORDER characters ends at a character of an allowed and of a blocked URL.

    `labelled` has columns characters, which begins with ORDER - 1 blanks and ends with one, and allowed.
    """
    return labelled.select("allowed", F.explode(_runs()).alias("run")).groupBy("run").agg(
        F.count_if("allowed").alias("n_allow"), F.count_if(~F.col("allowed")).alias("n_block"))


def _runs() -> Column:
    """The run of ORDER characters that ends at each character of column `characters`."""
    return F.expr(f"transform(sequence({ORDER}, length(characters)), i -> substring(characters, i - {ORDER - 1}, {ORDER}))")


def markov_models(work: Workspace, counts: DataFrame) -> list[DataFrame]:
    """For each run length from 1 to ORDER: run and `ratio`, the log of its last character's probability among allowed over that among blocked URLs.

    `counts` comes from `count_runs`; shorter runs are the ends of its runs.
    """
    tables: list[DataFrame] = []
    for length in range(1, ORDER + 1):
        runs = (counts.groupBy(F.expr(f"right(run, {length})").alias("run")).agg(F.sum("n_allow").alias("n_allow"), F.sum("n_block").alias("n_block"))
                .withColumn("context", F.expr("left(run, length(run) - 1)")))
        contexts = runs.groupBy("context").agg(
            F.sum("n_allow").alias("all_allow"), F.sum("n_block").alias("all_block"),
            F.count_if(F.col("n_allow") > 0).alias("kinds_allow"), F.count_if(F.col("n_block") > 0).alias("kinds_block"))
        joined = runs.join(contexts, "context")
        if tables:
            shorter = tables[-1].select(F.col("run").alias("suffix"), F.col("p_allow").alias("q_allow"), F.col("p_block").alias("q_block"))
            joined = joined.withColumn("suffix", F.expr("right(run, length(run) - 1)")).join(shorter, "suffix")
        else:
            joined = joined.withColumns({f"q_{side}": F.lit(1 / 256) for side in ("allow", "block")})

        def smoothed(side: str) -> Column:
            weight = F.greatest(F.col(f"kinds_{side}"), F.lit(1))
            return (F.col(f"n_{side}") + weight * F.col(f"q_{side}")) / (F.col(f"all_{side}") + weight)

        tables.append(work.store(joined.select("run", smoothed("allow").alias("p_allow"), smoothed("block").alias("p_block")), f"runs-{length}"))
    return [t.select("run", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio")) for t in tables]


def log_likelihood_difference(work: Workspace, urls: DataFrame, models: list[DataFrame]) -> DataFrame:
    """row and `score`, the mean over the characters of each url (row, characters), each after its longest known context.

    The models are asked once for each different run, not for each character.
    """
    runs = urls.select(F.explode(_runs()).alias("run")).distinct()
    for length, model in enumerate(models, 1):
        runs = runs.withColumn(f"run{length}", F.expr(f"right(run, {length})")).join(
            model.select(F.col("run").alias(f"run{length}"), F.col("ratio").alias(f"ratio{length}")), f"run{length}", "left")
    known = F.coalesce(*(F.col(f"ratio{length}") for length in range(len(models), 0, -1)), F.lit(0.0))
    ratios = work.store(runs.select("run", known.alias("ratio")), "ratios")
    return urls.select("row", F.explode(_runs()).alias("run")).join(ratios, "run").groupBy("row").agg(F.avg("ratio").alias("score"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, lost: float = LOST, unwanted: list[str] | None = None) -> DataFrame:
    """One row per row of `pages` (page_id, url): page_id, host, path, rule, verdict (allow or block), score.

    The longest fitting rule decides. Where none fits, `score` does, the
    length-normalised log-likelihood difference of the two models, which is null
    elsewhere. URLs that a rule allows are the accepted examples. The rejected ones
    are those that a rule blocks or, with `unwanted`, all whose host name holds one
    of these words. URLs without a host and path, null ones
    among them, and all URLs when there are no examples of either kind, score 0.
    Repeated rows each give a row; other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "urls")
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(rules)
    allowed = F.col("decided") == "allow"
    if unwanted:
        named = F.arrays_overlap(F.split("host", "[._-]"), F.array(*map(F.lit, unwanted)))
        allowed = F.when(named, False).when(allowed, True)
    # Whole hosts are kept out of training, so that the limit holds for hosts not seen before.
    parts = work.store(pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
                       .withColumns({"rule": rule, "decided": verdict}).withColumns({
                           "allowed": allowed, "kept_out": F.pmod(F.xxhash64("host"), F.lit(5)) == 0,
                           "characters": F.concat(F.lit(" " * (ORDER - 1)), unruled_characters(rules), F.lit(" "))}), "parts")
    counts = work.store(count_runs(parts.where("allowed IS NOT NULL AND NOT kept_out")), "counts")
    both = counts.agg(F.sum("n_allow") > 0, F.sum("n_block") > 0).first()
    scores = work.store(log_likelihood_difference(
        work, parts.where("rule IS NULL OR allowed AND kept_out").select("row", "characters"), markov_models(work, counts) if all(both) else []), "scores")
    scored = parts.join(scores, "row", "left")
    limit = scored.where("kept_out AND allowed").agg(F.percentile_approx("score", lost, 10_000)).first()[0]
    judged = F.when(F.col("score") >= (0.0 if limit is None else min(limit, 0.0)), "allow").otherwise("block")
    return (scored.withColumn("score", F.when(F.col("rule").isNull(), F.coalesce("score", F.lit(0.0))))
            .select("page_id", "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"), "score"))


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of the whole page table."""
    return filter_urls(read_table(spark, root, "pages", ["page_id", "url"]), unwanted=UNWANTED)
