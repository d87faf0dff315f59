"""Runnable jobs over a lake folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name: ``bet_rows``, ``odds_ticks``,
``match_versions``, ``landed_files``, ``queue_messages`` and ``h2h_base`` (the stored
per-match table).  Jobs that write (snapshots, rejects, quarantine, status tables)
write under a fresh folder in the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.functions.objects import feed_route
from matchfold.operators import filters, merge
from matchfold.operators import ordered as ordered_ops
from matchfold.operators import schema as schema_ops
from matchfold.operators.schema import OLDEST_ODDS_COLUMNS
from matchfold.operators.schema import validate_and_order as check_schema
from matchfold.plans import apply as apply_plan
from matchfold.plans import fold as fold_plan
from matchfold.plans import notifications as N
from matchfold.plans import bet_checks, bettors, markets, previews, quality, reports, results, serve
from matchfold.plans import refile as refile_plan
from matchfold.plans import reductions as R
from matchfold.plans.sizing import dealt_by_rows
from matchfold.sources import feeds
from matchfold.sources.snapshots import load_state_or_empty as _load_state
from matchfold.sources.snapshots import reliable_checkpoint, scratch_root
from matchfold.sources.snapshots import write_snapshot as _write


class Lake:
    """The tables of one lake folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return feeds.read_table(self.spark, self.dir, name)

    @property
    def bets(self) -> DataFrame:
        return self.table(feeds.BETS_TABLE)

    @property
    def ticks(self) -> DataFrame:
        return self.table(feeds.ODDS_TABLE)

    @property
    def matches(self) -> DataFrame:
        return self.table(feeds.MATCH_TABLE)

    @property
    def objects(self) -> DataFrame:
        return self.table(feeds.OBJECTS_TABLE)

    @property
    def messages(self) -> DataFrame:
        return self.table(feeds.MESSAGES_TABLE)

    @property
    def state(self) -> DataFrame:
        return check_schema(self.table(feeds.STATE_TABLE))

    def state_path(self) -> str:
        return feeds.table_path(self.dir, feeds.STATE_TABLE)

    def first_object(self, route: str) -> str:
        """Key of the first landed object of a feed, by landed_at then file_key."""
        row = (
            self.objects.where(feed_route("file_key") == route)
            .orderBy("landed_at", "file_key").select("file_key").first()
        )
        if row is None:
            raise ValueError(f"no landed {route} object")
        return row[0]

    def deliveries(self) -> DataFrame:
        checks = N.record_checks(self.messages, self.objects, R.rejected_bets_objects(self.bets))
        return N.delivery_status(checks)


class ObjectLake(Lake):
    """The same tables read from a lake folder of landed objects.

    Feeds come from ``<root>/<prefix>/<feed>/day=<label>/<name>`` objects, the listing
    from the folder's file metadata (landing time = modification time), and the stored
    table from ``state_location`` (a snapshot store or a Parquet path; empty if absent).
    """

    def __init__(self, spark: SparkSession, lake_root: str, state_location: str, bucket: str = ""):
        super().__init__(spark, lake_root)
        self.state_location = state_location
        self.bucket = bucket

    @property
    def bets(self) -> DataFrame:
        return feeds.read_feed_objects(self.spark, self.dir, "bets")

    @property
    def ticks(self) -> DataFrame:
        return feeds.read_feed_objects(self.spark, self.dir, "odds")

    @property
    def matches(self) -> DataFrame:
        return feeds.read_feed_objects(self.spark, self.dir, "match_result")

    @property
    def objects(self) -> DataFrame:
        return feeds.list_landed_objects(self.spark, self.dir, self.bucket)

    @property
    def state(self) -> DataFrame:
        return _load_state(self.spark, self.state_location)

    def state_path(self) -> str:
        return self.state_location


# ---------------------------------------------------------------- feed reductions


def bets_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled turnover and win/loss per match over the whole bets feed.

    Every row of a rejected object is written to a quarantine table.
    """
    bets = Lake(spark, tables_dir).bets
    red = R.reduce_bets_by_file(bets, materialize=True)
    bets.join(red.rejected.select("file_key"), "file_key", "left_semi").write.mode("errorifexists").parquet(
        scratch_root(spark, "bets-quarantine"))
    return red.per_file.groupBy("MatchId").agg(
        F.sum("TurnOver_SGD").alias("TurnOver_SGD"), F.sum("Winlost_SGD").alias("Winlost_SGD"))


def bets_file_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bets object and match: the deltas the additive merge adds.

    The rejected objects, with their bad-row counts, are written beside them.
    """
    red = R.reduce_bets_by_file(Lake(spark, tables_dir).bets, materialize=True)
    red.rejected.write.mode("errorifexists").parquet(scratch_root(spark, "rejected-bets-objects"))
    return red.per_file


def quarantine_bad_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bets objects set aside whole for non-numeric amounts in settled rows.

    Every row of those objects is written to a quarantine table; the summary per
    object is returned.
    """
    bets = Lake(spark, tables_dir).bets
    summary = R.quarantine_bad_amounts(bets)
    out = scratch_root(spark, "quarantine")
    bets.join(summary.select("file_key"), "file_key", "left_semi").write.mode("errorifexists").parquet(out)
    return summary


def match_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published version of each match over the whole match-result feed."""
    return R.match_latest(Lake(spark, tables_dir).matches)


def match_file_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each match within each match-result object."""
    return R.match_file_latest(Lake(spark, tables_dir).matches)


def match_newest_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-known profile of each match: newest non-null value per column."""
    return R.match_newest_non_null(Lake(spark, tables_dir).matches)


def odds_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing quote, market and last update per match over the odds feed."""
    return R.odds_summary(Lake(spark, tables_dir).ticks)


def odds_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing quote per match within each odds object."""
    return R.odds_file_summary(Lake(spark, tables_dir).ticks)


# ---------------------------------------------------------------- filters and scans


def filter_settled_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled bets (WON, LOSE, DRAW, exact text) of the covered sports, rows unchanged."""
    return filters.filter_settled_bets(Lake(spark, tables_dir).bets)


def filter_match_sports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match versions of the covered sports, rows unchanged."""
    return filters.filter_match_sports(Lake(spark, tables_dir).matches)


def filter_odds_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of the 1X2 (5) and two-way (11) markets, placeholders still kept."""
    return filters.filter_odds_markets(Lake(spark, tables_dir).ticks)


def drop_placeholder_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick except placeholder quotes (a null test drops the tick too)."""
    return filters.drop_placeholder_quotes(Lake(spark, tables_dir).ticks)


def split_odds_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's phase: 'pre', 'live', or null when the flag is unknown."""
    return filters.split_odds_phase(Lake(spark, tables_dir).ticks)


def scan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the first landed bets object, with the required-column check."""
    lake = Lake(spark, tables_dir)
    return feeds.scan_feed(lake.bets, lake.first_object("bets"), "bets")


def scan_day_partitions(spark: SparkSession, tables_dir: str, first_day: str = "20260201",
                        last_day: str = "20260207") -> DataFrame:
    """Odds rows of one week of day labels, for a backfill."""
    return feeds.scan_day_partitions(Lake(spark, tables_dir).ticks, first_day, last_day)


# ---------------------------------------------------------------- schema and state


def validate_and_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table checked against the target schema, in target order."""
    return check_schema(Lake(spark, tables_dir).table(feeds.STATE_TABLE))


def load_state_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored per-match table, or an empty typed one when nothing is stored."""
    return _load_state(spark, Lake(spark, tables_dir).state_path())


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored table as a new version in a fresh store and read it back."""
    lake = Lake(spark, tables_dir)
    return _write(spark, lake.state, scratch_root(spark, "snapshot"))


# ---------------------------------------------------------------- merges


def upsert_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-feed match delta merged into the stored table: new keys added, non-null values overwrite."""
    lake = Lake(spark, tables_dir)
    return merge.upsert_coalesce(lake.state, R.match_latest(lake.matches))


def upsert_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overwrite merge of the whole match feed, checked against the 27-column target."""
    lake = Lake(spark, tables_dir)
    return merge.upsert_validated(lake.state, R.match_latest(lake.matches))


def upsert_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-feed bets totals added to the stored totals (null totals become 0 on every row)."""
    lake = Lake(spark, tables_dir)
    return merge.upsert_additive(lake.state, R.bets_rollup(lake.bets))


def upsert_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-feed odds summary merged by recency: oldest opening, newest closing values."""
    lake = Lake(spark, tables_dir)
    return merge.upsert_by_recency(lake.state, R.odds_summary(lake.ticks), prefer_oldest=OLDEST_ODDS_COLUMNS)


def _apply_first(spark: SparkSession, tables_dir: str, feed: str, table: str) -> DataFrame:
    """Apply the first landed object of ``feed`` to the stored table as a new version."""
    lake = Lake(spark, tables_dir)
    result, _ = apply_plan.apply_object(
        spark, scratch_root(spark, f"apply-{feed}"), lake.state, feed, lake.table(table), lake.first_object(feed))
    return result


def apply_bets_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the first landed bets object to the stored table (a new version)."""
    return _apply_first(spark, tables_dir, "bets", feeds.BETS_TABLE)


def apply_match_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the first landed match-result object to the stored table (a new version)."""
    return _apply_first(spark, tables_dir, "match_result", feeds.MATCH_TABLE)


def apply_odds_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the first landed odds object to the stored table (a new version)."""
    return _apply_first(spark, tables_dir, "odds", feeds.ODDS_TABLE)


# ---------------------------------------------------------------- consolidation


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feed object applied in arrival order to the stored table: the flagship."""
    lake = Lake(spark, tables_dir)
    report = apply_plan.consolidate(
        spark, scratch_root(spark, "head_to_head"), lake.state, lake.objects, lake.bets, lake.matches, lake.ticks)
    return report.table


def rebuild_head_to_head_from_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same fold, starting from an empty typed table."""
    lake = Lake(spark, tables_dir)
    missing = scratch_root(spark, "no-state")
    report = apply_plan.consolidate(
        spark, scratch_root(spark, "rebuild"), _load_state(spark, missing),
        lake.objects, lake.bets, lake.matches, lake.ticks)
    return report.table


def head_to_head_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-feed deltas (by event time, not arrival) merged once into the stored table."""
    lake = Lake(spark, tables_dir)
    return fold_plan.fold(lake.state, fold_plan.event_time_deltas(lake.bets, lake.matches, lake.ticks))


# ---------------------------------------------------------------- notifications


def extract_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket, key, event time and name of every record of every notification body."""
    return N.extract_event_fields(Lake(spark, tables_dir).messages)


def decode_object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw notification key with its decoded object key."""
    return N.decode_keys(Lake(spark, tables_dir).messages)


def route_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed object's second key segment and feed route."""
    from matchfold.functions.objects import path_segment
    objects = Lake(spark, tables_dir).objects
    return objects.select("file_key", path_segment("file_key").alias("segment"), feed_route("file_key").alias("route"))


def filter_by_prefix(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Landed objects whose key starts with ``prefix`` (all objects for an empty prefix)."""
    objects = Lake(spark, tables_dir).objects
    return filters.filter_by_prefix(objects, prefix).select("file_key", "bucket", "landed_at")


def classify_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery turned into file references, skips or failures, record by record."""
    return N.classify_notifications(Lake(spark, tables_dir).messages)


def isolate_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed message ids per delivery batch; failed deliveries go to a status table."""
    deliveries = reliable_checkpoint(Lake(spark, tables_dir).deliveries())
    deliveries.where("failed").write.mode("errorifexists").parquet(scratch_root(spark, "failed-deliveries"))
    return N.isolate_failures(deliveries)


def retry_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every message; dead letters and pending retries go to their own tables."""
    states = reliable_checkpoint(N.retry_dead_letter(Lake(spark, tables_dir).deliveries()))
    root = scratch_root(spark, "message-states")
    states.where("state = 'dead_letter'").write.mode("errorifexists").parquet(f"{root}/dead_letters")
    states.where("state = 'retry'").write.mode("errorifexists").parquet(f"{root}/retries")
    return states


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: deliveries, usable records, failures, new dead letters, alarm."""
    return N.batch_metrics(Lake(spark, tables_dir).deliveries())


def duplicate_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects announced by more than one distinct message."""
    return N.duplicate_notifications(Lake(spark, tables_dir).messages)


def unannounced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects that no notification named."""
    lake = Lake(spark, tables_dir)
    return N.unannounced_files(lake.objects, lake.messages)


def notifications_for_missing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification records naming an object the listing lacks."""
    lake = Lake(spark, tables_dir)
    return N.notifications_for_missing_objects(lake.messages, lake.objects)


def handle_notification_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve every queue delivery: apply each announced object once, store the table as
    a new version, and return the outcome of every delivery (applied, skipped, failed)."""
    lake = Lake(spark, tables_dir)
    result = serve.serve_deliveries(spark, scratch_root(spark, "serve"), lake.messages, lake.objects,
                                    lake.bets, lake.matches, lake.ticks, lake.state)
    return result.outcomes



# ---------------------------------------------------------------- reports


def turnover_by_sport_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled turnover and house win/loss per sport and bet date."""
    return reports.turnover_by_sport_day(Lake(spark, tables_dir).bets)


def turnover_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled turnover, house win/loss and margin per league."""
    lake = Lake(spark, tables_dir)
    return reports.turnover_by_league(lake.bets, lake.matches)


def turnover_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled turnover, house win/loss and matches per bettor."""
    return reports.turnover_by_customer(Lake(spark, tables_dir).bets)


def top_matches_by_turnover(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` matches with the highest settled turnover, ranked."""
    return reports.top_matches_by_turnover(Lake(spark, tables_dir).bets, k)


def bets_without_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches with settled bets but no kept match-result version."""
    lake = Lake(spark, tables_dir)
    return reports.bets_without_match(lake.bets, lake.matches)


def score_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose final score changed between versions."""
    return reports.score_corrections(Lake(spark, tables_dir).matches)


def team_pair_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams from each match's latest version."""
    return reports.team_pair_record(Lake(spark, tables_dir).matches)


def closing_line_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each match's prices moved from opening to closing quote."""
    return reports.closing_line_movement(Lake(spark, tables_dir).ticks)


def odds_tick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks, distinct ticks and placeholders per match, market and phase."""
    return reports.odds_tick_counts(Lake(spark, tables_dir).ticks)


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which feeds contribute to each match after their filters."""
    lake = Lake(spark, tables_dir)
    return reports.feed_coverage(lake.bets, lake.matches, lake.ticks)


def approx_distinct_bettors_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bettors per match (merged HLL sketches)."""
    return reports.approx_distinct_bettors_per_match(Lake(spark, tables_dir).bets)


def approx_stake_quantiles_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile stake in SGD per sport (KLL)."""
    return reports.approx_stake_quantiles_by_sport(Lake(spark, tables_dir).bets)


# ---------------------------------------------------------------- data quality


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per odds and match-result object: rows dated before its day label."""
    lake = Lake(spark, tables_dir)
    return quality.late_rows_by_file(lake.ticks, lake.matches)


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed object: rows that exactly copy another row."""
    lake = Lake(spark, tables_dir)
    return quality.duplicate_feed_rows(lake.bets, lake.ticks, lake.matches)


def restated_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bets seen with more than one status across the feed."""
    return quality.restated_bets(Lake(spark, tables_dir).bets)


def stale_match_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose last-arriving object holds an older version than the newest."""
    lake = Lake(spark, tables_dir)
    return quality.stale_match_arrivals(lake.matches, lake.objects)


def live_ticks_before_kickoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks flagged live but stamped before the match's kick-off."""
    lake = Lake(spark, tables_dir)
    return quality.live_ticks_before_kickoff(lake.ticks, lake.matches)


def feed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per landed object: route, arrival, rows and matches."""
    lake = Lake(spark, tables_dir)
    return quality.feed_file_inventory(lake.objects, lake.bets, lake.ticks, lake.matches)


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What consolidating every landed object changed in the stored table."""
    lake = Lake(spark, tables_dir)
    with dealt_by_rows(lake.bets, lake.matches, lake.ticks):
        after, _ = fold_plan.fold_objects(lake.state, lake.objects, lake.bets, lake.matches, lake.ticks)
        after = reliable_checkpoint(after)
    return quality.snapshot_changes(lake.state, after)


# ---------------------------------------------------------------- building blocks over whole tables
#
# The operators the jobs above are made of, each run over the lake tables on its own,
# so they can be inspected, timed and checked separately.


def empty_from_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed empty per-match table a first run starts from (the lake is not read)."""
    del tables_dir
    return schema_ops.empty_from_schema(spark)


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match versions of the covered sports, selected and renamed to the table's columns."""
    kept = filters.filter_match_sports(Lake(spark, tables_dir).matches)
    return kept.selectExpr(*[f"`{f}` AS `{t}`" for f, t in R.MATCH_FIELDS], "modifiedOn")


def align_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-feed match delta with its key and shared columns cast to the stored types."""
    lake = Lake(spark, tables_dir)
    delta = R.match_latest(lake.matches)
    shared = [c for c in delta.columns if c in lake.state.columns]
    return schema_ops.align_types(delta, lake.state, shared)


def ensure_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bets totals merged into stored rows that have no key column.

    The stored rows get a null key, so none of them matches and every total is a new row.
    """
    lake = Lake(spark, tables_dir)
    totals = R.bets_rollup(lake.bets)
    stored = schema_ops.ensure_key(lake.state.drop(schema_ops.KEY), totals)
    return merge.upsert_coalesce(stored, totals)


def pad_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-feed odds summary padded with typed nulls to the 27 target columns."""
    return schema_ops.pad_columns(R.odds_summary(Lake(spark, tables_dir).ticks), schema_ops.TARGET_COLUMNS)


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and whole-feed odds summary rows stacked by column name."""
    lake = Lake(spark, tables_dir)
    return schema_ops.union_by_name(lake.state, R.odds_summary(lake.ticks))


def full_join_merged_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored table full-outer-joined with the whole-feed match delta on one merged key;
    clashing delta columns get the suffix ``_upd``."""
    lake = Lake(spark, tables_dir)
    return merge.full_join(lake.state, R.match_latest(lake.matches), "MatchId", suffix="_upd")


def full_join_both_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored table full-outer-joined with the whole-feed bets totals keeping both keys,
    which are then coalesced into one."""
    lake = Lake(spark, tables_dir)
    return merge.full_join_both_keys(lake.state, R.bets_rollup(lake.bets), "MatchId", suffix="_r")


def sum_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled turnover per match (stake times rate, nulls as 0), rejected objects left out."""
    return R.bets_rollup(Lake(spark, tables_dir).bets).select("MatchId", "TurnOver_SGD")


def sum_winloss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House win/loss per match ((stake - paid back) times rate), rejected objects left out."""
    return R.bets_rollup(Lake(spark, tables_dir).bets).select("MatchId", "Winlost_SGD")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole latest version row per match of the covered sports, modifiedOn included."""
    kept = filters.filter_match_sports(Lake(spark, tables_dir).matches)
    values = [f for f, _ in R.MATCH_FIELDS if f != "matchId"]
    return ordered_ops.latest_per_key(kept, ["matchId"], "modifiedOn", ["modifiedOn", *values])


def first_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market of each match's earliest kept tick (by modifiedOn, nulls first, then oddsId)."""
    return R.odds_summary(Lake(spark, tables_dir).ticks).select("MatchId", "BetType")


def opening_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and prices of each match's earliest pre-match kept tick (prices 0 when missing)."""
    s = R.odds_summary(Lake(spark, tables_dir).ticks)
    return s.select("MatchId", "FirstOddsId", "FirstOdds1", "FirstOdds2", "FirstCom1", "FirstCom2", "FirstComx")


def closing_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and prices of each match's latest live kept tick (prices 0 when missing)."""
    s = R.odds_summary(Lake(spark, tables_dir).ticks)
    return s.select("MatchId", "LastOddsId", "LastOdds1", "LastOdds2", "LastCom1", "LastCom2", "LastComx")


def last_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest modifiedOn among each match's kept ticks."""
    return R.odds_summary(Lake(spark, tables_dir).ticks).select("MatchId", "ModifiedOn")


def newest_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and the odds summary stacked; per match and column the newest non-null value."""
    lake = Lake(spark, tables_dir)
    return merge.upsert_by_recency(lake.state, R.odds_summary(lake.ticks), prefer_oldest=[])


def oldest_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and the odds summary stacked; per match and column the oldest non-null value."""
    lake = Lake(spark, tables_dir)
    return merge.upsert_by_recency(lake.state, R.odds_summary(lake.ticks),
                                   prefer_oldest=[c for c in schema_ops.TARGET_NAMES if c != "MatchId"])


def order_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept ticks ordered by match, then time (nulls first), then tick id: a range-partitioned sort."""
    return ordered_ops.order_ticks(filters.kept_ticks(Lake(spark, tables_dir).ticks))


def order_within_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match versions sorted inside each match by time, newest first, nulls last."""
    matches = Lake(spark, tables_dir).matches
    return ordered_ops.order_within_key(matches, "matchId", [F.col("modifiedOn").desc_nulls_last()])


def cast_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled bets of accepted objects with stake, rate and paid-back amount as doubles."""
    kept = reports.accepted_rows(Lake(spark, tables_dir).bets)
    return kept.selectExpr("BetId", "MatchId", "file_key", "CAST(Actual_Stake AS DOUBLE) AS stake",
                           "ActualRate AS rate", "CAST(Winlost AS DOUBLE) AS winlost")


def fill_and_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amounts above with nulls as 0 (NaN kept)."""
    return cast_to_double(spark, tables_dir).selectExpr(
        "BetId", "MatchId", "file_key", "coalesce(stake, 0D) AS stake", "coalesce(rate, 0D) AS rate",
        "coalesce(winlost, 0D) AS winlost")


def amount_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settled bet: turnover = stake x rate and house win/loss = (stake - winlost) x rate."""
    return fill_and_coalesce(spark, tables_dir).selectExpr(
        "BetId", "MatchId", "file_key", "stake * rate AS TurnOver_SGD", "(stake - winlost) * rate AS Winlost_SGD")


def null_aware_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick the three-valued tests the odds reduction uses: market, placeholders, phase."""
    from matchfold.functions import betting as B
    ticks = Lake(spark, tables_dir).ticks
    return ticks.select(
        "oddsId", "matchId",
        B.covered_market().alias("covered_market"),
        B.placeholder_quote().alias("placeholder"),
        B.kept_quote().alias("kept"),
        B.pre_match().alias("pre_match"),
        B.in_play().alias("in_play"),
    )


def path_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second '/' segment of every landed object key (null without '/')."""
    from matchfold.functions.objects import path_segment as segment
    return Lake(spark, tables_dir).objects.select("file_key", segment("file_key").alias("segment"))


def build_object_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``s3://<bucket>/<key>`` of every landed object."""
    from matchfold.functions.objects import object_uri
    return Lake(spark, tables_dir).objects.select("file_key", object_uri("bucket", "file_key").alias("uri"))


def apply_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the first landed feed object of any feed, by its own feed's merge rule."""
    lake = Lake(spark, tables_dir)
    first = (
        lake.objects.where(feed_route("file_key").isin("bets", "odds", "match_result"))
        .orderBy("landed_at", "file_key").select("file_key", feed_route("file_key").alias("route")).first()
    )
    table = {"bets": feeds.BETS_TABLE, "odds": feeds.ODDS_TABLE, "match_result": feeds.MATCH_TABLE}[first.route]
    result, _ = apply_plan.apply_object(spark, scratch_root(spark, "apply-feed"), lake.state, first.route,
                                        lake.table(table), first.file_key)
    return result


# ---------------------------------------------------------------- markets, results and open bets


def odds_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing quote per match and market."""
    return markets.odds_market_summary(Lake(spark, tables_dir).ticks)


def market_suspensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each market was suspended and when real prices returned."""
    return markets.market_suspensions(Lake(spark, tables_dir).ticks)


def prices_at_bet_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every settled bet with the prices that stood when it was placed."""
    lake = Lake(spark, tables_dir)
    return markets.prices_at_bet_time(lake.bets, lake.ticks)


def opening_price_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well opening two-way prices foretold results, per sport and price band."""
    lake = Lake(spark, tables_dir)
    return markets.opening_price_backtest(lake.ticks, lake.matches)


def match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods during which each state of a match was the published one."""
    return results.match_history(Lake(spark, tables_dir).matches)


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of every team, where beating a strong team counts for more."""
    return results.team_ratings(Lake(spark, tables_dir).matches)


def double_counted_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each match's totals overstate through repeated and restated bets."""
    lake = Lake(spark, tables_dir)
    return bet_checks.double_counted_bets(lake.bets, lake.objects)


def unsettled_bets_on_finished_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished matches with bets that the feed never settled."""
    lake = Lake(spark, tables_dir)
    return bet_checks.unsettled_bets_on_finished_matches(lake.bets, lake.matches)


def restore_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each match's totals lack because bets have no exchange rate."""
    return bettors.restore_missing_rates(Lake(spark, tables_dir).bets)


def bettor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of bets of every customer."""
    return bettors.bettor_sessions(Lake(spark, tables_dir).bets)


def odds_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly price bars of every match and selection, without gaps."""
    return markets.odds_bars(Lake(spark, tables_dir).ticks)


def match_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each match before kick-off."""
    lake = Lake(spark, tables_dir)
    return previews.match_preview(lake.matches, lake.ticks, lake.bets)


def refile_by_event_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the three feeds by event day; counts per day of what was written."""
    lake, root = Lake(spark, tables_dir), scratch_root(spark, "event-days")
    feeds_by_name = {"bets": lake.bets, "odds": lake.ticks, "match_result": lake.matches}
    return refile_plan.day_report({feed: refile_plan.refile(rows, feed, root) for feed, rows in feeds_by_name.items()})
