"""Advertising reports over the search-term snapshot table and rep assignments.

Each job takes the session and the folder holding the tables, and returns a
DataFrame; nothing is collected except file names, snapshot dates and, for
the heavy hitters, one grand total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import plain_text, ratio_2dp
from shelfwise.operators import advertising as ad
from shelfwise.operators.frames import deal_out
from shelfwise.session import checkpoint_root
from shelfwise.sources import read_table

SNAPSHOTS = "term_snapshots"
ASSIGNMENTS = "rep_campaigns"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot lines; currency and portfolio only when the table carries them (clean loads drop them)."""
    table = read_table(spark, root, SNAPSHOTS)
    return table.select(*[c for c in ad.SNAPSHOT_COLUMNS if c in table.columns])


def _week(spark: SparkSession, root: str, n: int = 7) -> ad.Week:
    return ad.Week(spark, _snapshots(spark, root), n)


def weekly_table(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    week = _week(spark, root, n)
    return ad.weekly_rollup(ad.daily_activity(week), week.from_date, week.to_date)


def snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per file: snapshot date, all rows and rows on the snapshot date."""
    return ad.snapshot_dates(read_table(spark, root, SNAPSHOTS, ["file_name", "last_day"]))


def snapshot_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Files newest first by name, each with the next older file and both snapshot dates."""
    files = read_table(spark, root, SNAPSHOTS, ["file_name", "last_day"]).groupBy("file_name").agg(F.max("last_day").alias("snapshot_date"))
    newest_first = Window.orderBy(F.desc("file_name"))  # over one row per file
    return files.select(
        "file_name", F.row_number().over(newest_first).cast("bigint").alias("seq"), "snapshot_date",
        F.lead("file_name").over(newest_first).alias("older_file"), F.lead("snapshot_date").over(newest_first).alias("older_snapshot_date"),
    )


def latest_snapshot_files(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """The n greatest file names; seq 1 is the greatest."""
    names = ad.latest_file_names(read_table(spark, root, SNAPSHOTS, ["file_name"]), n)
    return spark.createDataFrame([(name, i) for i, name in enumerate(names, start=1)], "file_name string, seq bigint")


def snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Activity per key between every pair of adjacent files over the whole history."""
    return ad.snapshot_deltas(spark, _snapshots(spark, root)).select(*ad.DELTA_COLUMNS)


def first_day_terms(spark: SparkSession, root: str) -> DataFrame:
    """Newest file's slice rows whose first impression is on its snapshot date."""
    week = _week(spark, root, 1)
    if not week.order:
        return spark.createDataFrame([], _first_day_schema())
    return ad.first_day_rows(week.slices(), 1).select(*ad.SLICE_KEYS, "snapshot_date", *ad.COUNTERS)


def _first_day_schema() -> str:
    cols = [f"{c} string" for c in ad.TERM_KEYS] + ["first_day date", "snapshot_date date"]
    cols += [f"{c} {ad.counter_type(c)}" for c in ad.COUNTERS]
    return ", ".join(cols)


def search_term_daily(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Activity between adjacent files among the n newest, plus first-day rows, with cpc and acos."""
    return ad.daily_activity(_week(spark, root, n))


def search_term_weekly(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Weekly totals per term over the n newest files, ratios recomputed from the sums."""
    return weekly_table(spark, root, n)


def search_term_history(spark: SparkSession, root: str) -> DataFrame:
    """Deltas of the whole history summed per Monday-start week of their to_date."""
    deltas = ad.snapshot_deltas(spark, _snapshots(spark, root))
    weeks = deltas.withColumn("week_start", F.date_trunc("week", "to_date").cast("date"))
    sums = weeks.groupBy("week_start", *ad.TERM_KEYS).agg(
        *[ad.typed_counter(F.sum(c), c) for c in ad.COUNTERS]
    )
    return ad.with_ratios(sums).select("week_start", *ad.TERM_KEYS, *ad.COUNTERS, "cpc", "acos")


def campaign_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals per campaign."""
    return ad.summarize(weekly_table(spark, root), ["campaign"])


def match_type_performance(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals per match type as written."""
    return ad.summarize(weekly_table(spark, root), ["match_type"])


def zero_sale_terms(spark: SparkSession, root: str, min_cost: str = "5.00") -> DataFrame:
    """Weekly terms that cost at least min_cost and sold nothing."""
    weekly = weekly_table(spark, root)
    return weekly.where(
        (F.col("ads_cost") >= F.lit(min_cost).cast("decimal(18,2)"))
        & ((F.col("same_sales") + F.col("other_sales")) == 0)
    ).select(*ad.TERM_KEYS, "clicks", "ads_cost")


def top_terms_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k costliest weekly terms of each campaign.

    The rank filter lets Spark keep only k rows per campaign in each task
    before the shuffle, so a large campaign does not gather in one task.
    """
    weekly = weekly_table(spark, root)
    w = Window.partitionBy("campaign").orderBy(
        F.desc("ads_cost"), "search_term", "ad_group", "keyword", "match_type"
    )
    ranked = weekly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "campaign", F.col("rank").cast("int").alias("rank"), "ad_group", "keyword", "match_type", "search_term",
        "ads_cost", "same_sales", "other_sales",
    )


def unassigned_campaign_spend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly spend and sales of campaigns that no assignment names exactly."""
    weekly = weekly_table(spark, root)
    assigned = read_table(spark, root, ASSIGNMENTS, ["campaign"]).where(F.col("campaign").isNotNull())
    orphan = weekly.join(assigned.distinct(), "campaign", "left_anti")
    return orphan.groupBy("campaign").agg(
        F.sum("ads_cost").cast("decimal(18,2)").alias("ads_cost"),
        F.sum(F.col("same_sales") + F.col("other_sales")).cast("decimal(18,2)").alias("sales"),
    )


def rep_weekly_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each recipient's weekly rows: campaigns assigned to them, matched exactly."""
    return ad.rows_for_recipients(weekly_table(spark, root), read_table(spark, root, ASSIGNMENTS))


def rep_daily_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each recipient's daily rows: campaigns assigned to them, matched exactly."""
    daily = ad.daily_activity(_week(spark, root))
    return ad.rows_for_recipients(daily, read_table(spark, root, ASSIGNMENTS))


def snapshot_key_problems(spark: SparkSession, root: str) -> DataFrame:
    """Keys on more than one line of a file, with the number of distinct whole lines.

    Few lines repeat, so counting them where they are read would hold nearly all of
    them in memory. They are dealt out first, by the whole line: a key with many
    different lines is spread, too.
    """
    rows = read_table(spark, root, SNAPSHOTS)
    keys = ["file_name"] + ad.SLICE_KEYS
    per_line = deal_out(rows, rows.count(), *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_line.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("bigint").alias("distinct_lines")
    )
    return per_key.where(F.col("lines") > 1).withColumn("conflicting", F.col("distinct_lines") > 1)


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct search terms per campaign, by a HyperLogLog sketch that is exact to a fraction of a percent for small campaigns."""
    rows = read_table(spark, root, SNAPSHOTS, ["campaign", "search_term"])
    return rows.groupBy("campaign").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("search_term", 14)).cast("double").alias("distinct_terms")
    )


def approx_cpc_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile cpc per match type over daily rows with clicks."""
    daily = ad.daily_activity(_week(spark, root)).where((F.col("clicks") > 0) & F.col("cpc").isNotNull())
    q = F.percentile_approx("cpc", [0.5, 0.9, 0.99], 10000)
    agg = daily.groupBy("match_type").agg(q.alias("q"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    return agg.select(
        "match_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "rows"
    )


def heavy_hitter_terms(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Search terms holding at least `share` of all impressions gained over the history.

    Per-term totals are aggregated once and checkpointed to the shared
    checkpoint folder, so the grand total and the filter read them back
    instead of recomputing the deltas.
    """
    checkpoint_root(spark)
    deltas = ad.snapshot_deltas(spark, _snapshots(spark, root))
    per_term = deltas.groupBy("search_term").agg(F.sum("impressions").cast("bigint").alias("impressions")).checkpoint()
    total = per_term.agg(F.sum("impressions")).first()[0] or 0
    return per_term.where(F.col("impressions") >= F.lit(total) * F.lit(share))


def ad_group_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals per campaign and ad group, the level at which reps set negative keywords."""
    return ad.summarize(weekly_table(spark, root), ["campaign", "ad_group"])


def negative_phrase_candidates(spark: SparkSession, root: str, min_cost: str = "5.00") -> DataFrame:
    """Phrases of one to three words that recur in an ad group's weekly terms, cost at least min_cost and sold nothing.

    A row counts once for each different phrase in its term, however often it is there.
    """
    rows = weekly_table(spark, root).withColumn("term", plain_text("search_term")).withColumn("words", F.filter(F.split("term", " "), lambda w: w != ""))
    phrases = F.expr("""array_distinct(flatten(transform(sequence(1, 3), n -> if(size(words) < n, array(),
        transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))))""")
    # Rows with the same plain term hold the same phrases: added up first, each term is expanded once.
    terms = rows.groupBy("campaign", "ad_group", "term", "words").agg(
        F.sum("clicks").alias("clicks"), F.sum("ads_cost").alias("ads_cost"), F.sum(F.col("same_sales") + F.col("other_sales")).alias("sales"))
    found = terms.withColumn("phrase", F.explode(phrases)).groupBy("campaign", "ad_group", "phrase").agg(
        F.count("*").alias("terms"), F.sum("clicks").cast("bigint").alias("clicks"), F.sum("ads_cost").cast("decimal(18,2)").alias("ads_cost"), F.sum("sales").alias("sales"))
    return found.where((F.col("terms") >= 2) & (F.col("ads_cost") >= F.lit(min_cost).cast("decimal(18,2)")) & (F.col("sales") <= 0)).drop("sales")


def new_keyword_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Search terms that sold this week though no exact keyword in any file targets them, case and spacing aside."""
    sold = weekly_table(spark, root).groupBy(plain_text("search_term").alias("term")).agg(
        F.count_distinct("campaign").alias("campaigns"), F.sum("clicks").cast("bigint").alias("clicks"), F.sum("ads_cost").cast("decimal(18,2)").alias("ads_cost"),
        F.sum(F.col("same_transactions") + F.col("other_transactions")).cast("bigint").alias("transactions"),
        F.sum(F.col("same_sales") + F.col("other_sales")).cast("decimal(18,2)").alias("sales")).where("transactions > 0")
    exact = read_table(spark, root, SNAPSHOTS, ["match_type", "keyword"]).where("match_type = 'EXACT'").select("keyword").distinct()
    targeted = exact.select(plain_text("keyword").alias("term")).distinct()
    return sold.join(targeted, "term", "left_anti").withColumn("acos", ratio_2dp("ads_cost", "sales"))


def keyword_bid_plan(spark: SparkSession, root: str, target_acos: float = 0.30, min_clicks: int = 20) -> DataFrame:
    """The bid per keyword at which clicks cost `target_acos` of the sales they bring.

    Where a keyword has fewer than min_clicks, its ad group, campaign or the whole
    account speaks for it, whichever comes first with enough. Counters of the history
    are added up per keyword once; the wider levels add up those sums.
    """
    checkpoint_root(spark)
    keys = ["campaign", "ad_group", "keyword", "match_type"]
    history = ad.snapshot_deltas(spark, _snapshots(spark, root)).withColumn("sales", F.col("same_sales") + F.col("other_sales"))
    measures = {"clicks": "bigint", "ads_cost": "decimal(18,2)", "sales": "decimal(18,2)"}
    sums = lambda rows, by: rows.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in measures.items()])
    keywords = sums(history, keys).checkpoint()
    wider = lambda by, name: sums(keywords, by).select(*by, F.struct(F.lit(name).alias("level"), "clicks", "sales").alias(name))
    account = keywords.agg(F.coalesce(F.sum("clicks"), F.lit(0)), F.coalesce(F.sum("sales"), F.lit(0))).first()
    joined = keywords.join(wider(keys[:2], "ad_group_sums"), keys[:2]).join(wider(keys[:1], "campaign_sums"), keys[:1])
    levels = [("keyword", F.col("clicks"), F.col("sales")), ("ad_group", F.col("ad_group_sums.clicks"), F.col("ad_group_sums.sales")),
              ("campaign", F.col("campaign_sums.clicks"), F.col("campaign_sums.sales"))]
    of = lambda name, clicks, sales: F.struct(F.lit(name).alias("level"), clicks.cast("bigint").alias("clicks"), sales.cast("double").alias("sales"))
    chosen = F.coalesce(*[F.when(clicks >= min_clicks, of(name, clicks, sales)) for name, clicks, sales in levels], of("account", F.lit(account[0]), F.lit(account[1])))
    bid = F.when(F.col("chosen.clicks") > 0, F.lit(target_acos) * F.greatest("chosen.sales", F.lit(0.0)) / F.col("chosen.clicks"))
    return joined.withColumn("chosen", chosen).select(*keys, "clicks", "ads_cost", "sales", "chosen.level", bid.alias("bid"))
