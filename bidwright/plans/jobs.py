"""Named jobs: each takes a Spark session and a folder of input tables.

Every job reads the Parquet tables it needs from the folder (see
``bidwright.sources.tables``) and returns a DataFrame; jobs that write
something (an upload, a quarantine table, rollups, a merged table) write it
under the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.operators import checks, coded, daily, dimensions, documented, forecast, lookups, markets, reports
from bidwright.operators import rollups, smoothing, spend, typos
from bidwright.plans import merge, pricing, rollup_refresh, upload, workspace
from bidwright.plans.load import write_rollups
from bidwright.sources.buckets import store_in_buckets
from bidwright.sources.tables import read_inputs, read_table

DEFAULT_TEXT = "used cars for sale"
DEFAULT_MATCH_TYPE = "broad"
DEFAULT_LAST_DAY = "2026-11-28"
DEFAULT_SPLIT_DAY = dt.date(2026, 10, 30)
DEFAULT_CUT_OFF = dt.date(2026, 11, 30)
DEFAULT_BUCKETS = 16


def _kw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kw_attributes")


def _kp(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "kw_attributes"), read_table(spark, folder, "kw_performance")


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kw_daily_report")


# Dimensions and filters -----------------------------------------------------

def ad_group_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ad group parsed into market, make, model and model year."""
    return dimensions.ad_group_dimensions(_kw(spark, folder))


def extract_make_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword row with the make and model parsed from its ad group."""
    return dimensions.extract_make_model(_kw(spark, folder))


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword row with the four-digit model year from its ad group's last two characters."""
    return dimensions.extract_year(_kw(spark, folder))


def extract_market(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword row with the market code parsed from its ad group."""
    return dimensions.extract_market(_kw(spark, folder))


def keyword_filter(spark: SparkSession, folder: str, text: str = DEFAULT_TEXT) -> DataFrame:
    """All keyword rows of one text, ignoring letter case (default 'used cars for sale')."""
    return dimensions.keyword_filter(_kw(spark, folder), text)


def match_type_filter(spark: SparkSession, folder: str, match_type: str = DEFAULT_MATCH_TYPE) -> DataFrame:
    """All keyword rows of one match type, ignoring letter case (default 'broad')."""
    return dimensions.match_type_filter(_kw(spark, folder), match_type)


def distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct keyword texts to price, as stored."""
    return dimensions.distinct_keywords(_kw(spark, folder))


def keyword_representative(spark: SparkSession, folder: str) -> DataFrame:
    """Per case-folded text, the vehicle and match type of its lowest-id row."""
    return dimensions.keyword_representative(_kw(spark, folder))


def fan_out_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (text, keyword id) pairs that a text's bid is copied to."""
    return dimensions.fan_out_ids(_kw(spark, folder))


# Rollups and aggregates -----------------------------------------------------

def performance_join(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows: performance joined to keyword rows on keyword id."""
    return rollups.performance_join(*_kp(spark, folder))


def bucketed_inputs(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The fact rows, joined bucket by bucket from tables stored by keyword id."""
    keywords, performance = _kp(spark, folder)
    return rollups.performance_join(
        store_in_buckets(keywords, "kw_attributes_by_id", buckets),
        store_in_buckets(performance, "kw_performance_by_id", buckets),
    )


def keyword_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and conversion rate per case-folded text."""
    return rollups.keyword_cvr(*_kp(spark, folder))


def ad_group_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and conversion rate per ad group."""
    return rollups.ad_group_cvr(*_kp(spark, folder))


def vehicle_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and conversion rate per vehicle (make, model, year)."""
    return rollups.vehicle_cvr(*_kp(spark, folder))


def model_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and conversion rate per make and model."""
    return rollups.model_cvr(*_kp(spark, folder))


def market_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and conversion rate per market."""
    return rollups.market_cvr(*_kp(spark, folder))


def site_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """The site conversion rate over all performance rows."""
    return rollups.site_cvr(read_table(spark, folder, "kw_performance"))


def keyword_ad_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, summed conversions and summed CVRs of its ad groups."""
    kw, perf = _kp(spark, folder)
    return rollups.keyword_ad_group_totals(kw, rollups.ad_group_cvr(kw, perf))


def keyword_market_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, the plain mean CVR of the markets it is bought in."""
    kw, perf = _kp(spark, folder)
    return rollups.keyword_market_cvr(kw, rollups.market_cvr(kw, perf))


def keyword_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, mean quality score and summed bid estimates."""
    return rollups.keyword_estimates(_kw(spark, folder))


def mean_top_page_bid(spark: SparkSession, folder: str) -> DataFrame:
    """The mean top-of-page estimate over all keyword rows."""
    return rollups.mean_top_page_bid(_kw(spark, folder))


def current_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Units on site per case-folded vehicle."""
    return rollups.current_inventory(read_table(spark, folder, "inventory_current_onsite"))


def historical_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing average units per case-folded vehicle."""
    return rollups.historical_inventory(read_table(spark, folder, "inventory_historical"))


def materialize_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the four rollup tables, then returns them stacked, read back."""
    inputs = read_inputs(spark, folder)
    out = workspace.run_folder(spark, "rollups")
    paths = write_rollups(inputs, out)
    levels = {name[: -len("_cvr")]: spark.read.parquet(path) for name, path in paths.items()}
    return rollups.stack_levels(levels)


# Lookups --------------------------------------------------------------------

def revenue_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per sale for each make and model named in the ad groups."""
    return lookups.revenue_lookup(_kw(spark, folder), read_table(spark, folder, "make_model_asr"))


def rollup_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, conversions and CVR at keyword, ad-group, vehicle and model level."""
    return lookups.rollup_lookup(*_kp(spark, folder)).select(
        "keyword_key", "kw_conv", "kw_cvr", "ag_conv", "ag_cvr", "veh_conv", "veh_cvr", "mod_conv", "mod_cvr"
    )


def inventory_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, current and historical stock of its representative vehicle."""
    return lookups.inventory_lookup(
        _kw(spark, folder),
        read_table(spark, folder, "inventory_current_onsite"),
        read_table(spark, folder, "inventory_historical"),
    )


def attach_globals(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, the site CVR and the mean top-of-page estimate."""
    return lookups.attach_globals(*_kp(spark, folder))


def exact_siblings(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, the exact-match texts sharing one of its ad groups."""
    return lookups.exact_siblings(_kw(spark, folder))


# Coded rules ----------------------------------------------------------------

def _cut(spark: SparkSession):
    """Stores an intermediate result in the session's checkpoint folder."""
    workspace.shared_folder(spark)
    return lambda df: df.checkpoint()


def _priced_texts(spark: SparkSession, inputs) -> DataFrame:
    return coded.price_texts(inputs, cut=_cut(spark))


def _priced_ids(spark: SparkSession, inputs) -> DataFrame:
    return documented.price_ids(inputs, cut=_cut(spark))


def _coded(spark: SparkSession, folder: str) -> DataFrame:
    return _priced_texts(spark, read_inputs(spark, folder))


def base_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Coded rules: tier and base bid per text."""
    facts = coded.pricing_facts(read_inputs(spark, folder))
    return coded.base_bid(facts).select("keyword_key", "tier", "base_bid")


def inventory_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Coded rules: the bid after the low-stock rule, per text."""
    facts = coded.pricing_facts(read_inputs(spark, folder))
    return coded.inventory_adjustment(coded.base_bid(facts)).select("keyword_key", "b1")


def market_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Coded rules: the bid after the market rule, per text."""
    df = coded.pricing_facts(read_inputs(spark, folder))
    for step in (coded.base_bid, coded.inventory_adjustment, coded.market_adjustment):
        df = step(df)
    return df.select("keyword_key", "b2")


def quality_score_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Coded rules: the quality-score cap and the capped bid, per text."""
    df = coded.pricing_facts(read_inputs(spark, folder))
    for step in (coded.base_bid, coded.inventory_adjustment, coded.market_adjustment, coded.quality_score_cap):
        df = step(df)
    return df.select("keyword_key", "cap", "b3")


def bid_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Coded rules: the bid after the ceiling of 12, per text."""
    df = coded.pricing_facts(read_inputs(spark, folder))
    for step in (coded.base_bid, coded.inventory_adjustment, coded.market_adjustment, coded.quality_score_cap,
                 coded.bid_ceiling):
        df = step(df)
    return df.select("keyword_key", "b4")


def broad_match_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Coded rules: the final bid per text, broad texts capped by their exact siblings."""
    return _coded(spark, folder).select("keyword_key", "bid")


def keyword_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The coded pricing run: writes the priced table, the issues and the upload."""
    run = pricing.run_pricing(spark, read_inputs(spark, folder), workspace.run_folder(spark, "pricing"))
    return spark.read.parquet(run.bids)


def bid_upload_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The coded pricing run; returns the upload it wrote (unpriced ids dropped), read back."""
    out = workspace.run_folder(spark, "pricing")
    pricing.run_pricing(spark, read_inputs(spark, folder), out)
    return upload.read_bid_upload(spark, f"{out}/upload")


def bid_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The coded pricing run; returns the unpriced texts it set aside while pricing the rest."""
    run = pricing.run_pricing(spark, read_inputs(spark, folder), workspace.run_folder(spark, "pricing"))
    return spark.read.parquet(run.issues)


def broad_cap_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Coded bids with the broad cap applied until no bid changes."""
    workspace.shared_folder(spark)
    inputs = read_inputs(spark, folder)
    return reports.broad_cap_fixpoint(_priced_texts(spark, inputs), inputs.keywords)


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """The coded tier mix for conversion thresholds 5, 10, 20 and 50."""
    return reports.threshold_sensitivity(coded.pricing_facts(read_inputs(spark, folder)))


def bid_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of coded bids per tier."""
    return reports.bid_quantiles(_coded(spark, folder))


def coded_bid_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Coded upload bids that are negative or above their quality-score cap."""
    inputs = read_inputs(spark, folder)
    return reports.coded_bid_anomalies(inputs.keywords, _priced_texts(spark, inputs))


def broad_exact_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Broad keywords still bidding above an exact keyword of their ad group."""
    inputs = read_inputs(spark, folder)
    return reports.broad_exact_violations(inputs.keywords, _priced_texts(spark, inputs))


def ad_group_bid_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad group, keyword ids, priced ids and the range and mean of coded bids."""
    inputs = read_inputs(spark, folder)
    return reports.ad_group_bid_summary(inputs.keywords, _priced_texts(spark, inputs))


# Documented rules -----------------------------------------------------------

def _documented_until(spark: SparkSession, folder: str, last):
    df = documented.pricing_facts(read_inputs(spark, folder))
    for step in (documented.base_bid, documented.inventory_adjustment, documented.market_adjustment,
                 documented.quality_score_cap, documented.bid_ceiling):
        df = step(df)
        if step is last:
            break
    return df


def base_bid_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules: tier and base bid per keyword id."""
    return _documented_until(spark, folder, documented.base_bid).select("kw_id", "tier", "base_bid")


def inventory_adjustment_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules: the bid after the low-stock reduction, per id."""
    return _documented_until(spark, folder, documented.inventory_adjustment).select("kw_id", "b1")


def market_adjustment_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules: the bid after the market adjustment, per id."""
    return _documented_until(spark, folder, documented.market_adjustment).select("kw_id", "b2")


def quality_score_cap_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules: the quality-score cap and the capped bid, per id."""
    return _documented_until(spark, folder, documented.quality_score_cap).select("kw_id", "cap", "b3")


def bid_ceiling_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules: the bid after the ceiling of 12, per id."""
    return _documented_until(spark, folder, documented.bid_ceiling).select("kw_id", "b4")


def broad_match_cap_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules: the final bid per id, broad ids capped in their ad group."""
    return _priced_ids(spark, read_inputs(spark, folder)).select("kw_id", "bid")


def keyword_bids_documented(spark: SparkSession, folder: str) -> DataFrame:
    """The documented pricing run: writes the priced table and the upload."""
    run = pricing.run_pricing(spark, read_inputs(spark, folder), workspace.run_folder(spark, "pricing"),
                              rules="documented")
    return spark.read.parquet(run.bids)


def stock_limited_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword ids the documented stock rule lowers: what low stock costs in bids."""
    return reports.stock_limited_keywords(_priced_ids(spark, read_inputs(spark, folder)))


def market_bid_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and tier, ids priced by the documented rules and their bids."""
    return reports.market_bid_summary(_priced_ids(spark, read_inputs(spark, folder)))


def bid_issues_documented(spark: SparkSession, folder: str) -> DataFrame:
    """The documented pricing run; returns the unpriced ids it set aside while pricing the rest."""
    run = pricing.run_pricing(spark, read_inputs(spark, folder), workspace.run_folder(spark, "pricing"),
                              rules="documented")
    return spark.read.parquet(run.issues)


# Spend and return -----------------------------------------------------------

def bid_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword id, the change of its documented bid against the upload published before."""
    previous = spark.read.schema(schemas.BID_UPLOAD).parquet(f"{folder.rstrip('/')}/bid_upload_previous.parquet")
    bids = _priced_ids(spark, read_inputs(spark, folder)).select(F.col("kw_id").alias("keyword_id"), "bid")
    return spend.bid_changes(bids, previous)


def budget_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, what the last 120 days' clicks cost and the most they would cost at documented bids."""
    inputs = read_inputs(spark, folder)
    return spend.budget_impact(_priced_ids(spark, inputs), inputs.performance)


def budget_limited_bids(spark: SparkSession, folder: str, budgets: DataFrame | None = None) -> DataFrame:
    """Documented bids, lowered market by market to its budget; writes the upload."""
    inputs = read_inputs(spark, folder)
    limited = spend.limit_to_budget(_priced_ids(spark, inputs), inputs.performance, budgets)
    bids = workspace.stored(limited, "budget-limited-bids")
    upload.write_bid_upload(spark, bids.select("keyword_id", "bid"), workspace.run_folder(spark, "upload"), drop_null=True)
    return bids


def return_on_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per make and model, ad spend against the revenue of the cars sold through the ads."""
    return spend.return_on_ad_spend(*_kp(spark, folder), read_table(spark, folder, "make_model_asr"))


def pricing_level_backtest(spark: SparkSession, folder: str, split_day: dt.date = DEFAULT_SPLIT_DAY) -> DataFrame:
    """Per tier, conversions since a day against those that the rates known on that day promised."""
    return spend.pricing_level_backtest(_kw(spark, folder), _report(spark, folder), split_day)


def smoothed_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword id, a conversion rate that leans on its ad group, vehicle and model the less traffic it has."""
    return smoothing.smoothed_cvr(smoothing.unit_sums(*_kp(spark, folder)), _cut(spark))


def market_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, how well it converts once its mix of models is allowed for."""
    return markets.market_effects(markets.market_model_sums(*_kp(spark, folder)), _cut(spark))


def unadvertised_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, vehicles in stock that none of its ad groups advertises."""
    return markets.unadvertised_stock(_kw(spark, folder), read_table(spark, folder, "inventory_current_onsite"))


# Both rule sets -------------------------------------------------------------

def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Units and unpriced units per tier under both rule sets."""
    inputs = read_inputs(spark, folder)
    return reports.tier_counts(_priced_texts(spark, inputs), _priced_ids(spark, inputs))


def bid_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyword id's coded and documented tier and bid side by side."""
    inputs = read_inputs(spark, folder)
    return reports.bid_rule_comparison(_priced_texts(spark, inputs), _priced_ids(spark, inputs))


def vehicle_stock_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle, stock now and in history and each rule set's low-stock factor."""
    return reports.vehicle_stock_status(
        read_table(spark, folder, "inventory_current_onsite"), read_table(spark, folder, "inventory_historical")
    )


# Input checks ---------------------------------------------------------------

def unparsable_ad_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantined keyword rows aside and returns them, read back."""
    out = workspace.run_folder(spark, "unparsable-ad-groups")
    checks.unparsable_ad_groups(_kw(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def orphan_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Performance rows whose keyword id is null or unknown."""
    return checks.orphan_performance(*_kp(spark, folder))


def duplicate_keyword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword ids on more than one keyword row."""
    return checks.duplicate_keyword_ids(_kw(spark, folder))


def repeated_performance_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword ids with more than one performance row."""
    return checks.repeated_performance_ids(read_table(spark, folder, "kw_performance"))


def revenue_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue keys held by several rows once letter case is ignored."""
    return checks.revenue_key_conflicts(read_table(spark, folder, "make_model_asr"))


def vehicle_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles in ad groups that lack current stock, stock history or revenue."""
    inputs = read_inputs(spark, folder)
    return checks.vehicle_coverage(inputs.keywords, inputs.inventory_current, inputs.inventory_history,
                                   inputs.revenue)


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and null counts of every column of every input table."""
    return checks.input_profile({name: read_table(spark, folder, name) for name in schemas.ALL_TABLES})


def multi_group_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that span several ad groups, vehicles or match types."""
    return checks.multi_group_texts(_kw(spark, folder))


def keyword_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate per text from impressions exported as text."""
    return checks.keyword_ctr(*_kp(spark, folder))


def top_keyword_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 texts with the most conversions."""
    return checks.top_keyword_texts(*_kp(spark, folder))


def keyword_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of keyword texts that differ by one character other than a digit."""
    return typos.keyword_typos(_kw(spark, folder))


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct texts per market."""
    return checks.approx_distinct_texts(_kw(spark, folder))


# Daily report ---------------------------------------------------------------

def late_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the late rows to a quarantine table and returns them, read back."""
    out = workspace.run_folder(spark, "late-report-rows")
    daily.late_rows(_report(spark, folder)).write.parquet(out)
    return spark.read.schema(schemas.KW_DAILY_REPORT).parquet(out)


def rolling_performance_l120d(spark: SparkSession, folder: str, last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Writes the rebuilt 120-day performance table and returns it, read back."""
    out = workspace.run_folder(spark, "performance-l120d")
    daily.rolling_performance(_report(spark, folder), last_day).write.parquet(out)
    return spark.read.parquet(out)


def conversion_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day, conversions as first reported against after restatements."""
    return daily.conversion_lag_report(_report(spark, folder))


def conversion_forecast(spark: SparkSession, folder: str, cut_off: dt.date = DEFAULT_CUT_OFF) -> DataFrame:
    """Per report day, the conversions known at a cut-off, what they should grow to, and what they grew to."""
    return forecast.conversion_forecast(_report(spark, folder), cut_off)


def cvr_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, the runs of report days between shifts of its conversion rate."""
    return markets.cvr_breaks(_report(spark, folder))


def device_bid_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and device, by which share to raise or lower bids."""
    return daily.device_bid_adjustments(_report(spark, folder))


def market_cvr_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly conversion rate per market from the daily report, to see whether market adjustments are stable."""
    return daily.market_weekly_cvr(_report(spark, folder))


def performance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword ids where the delivered and rebuilt 120-day numbers differ."""
    rolling = daily.rolling_performance(_report(spark, folder), DEFAULT_LAST_DAY)
    return daily.performance_reconciliation(read_table(spark, folder, "kw_performance"), rolling)


def _stored_window(spark: SparkSession, folder: str) -> DataFrame:
    """The 120-day window, written once since pricing reads it several times."""
    return workspace.stored(daily.rolling_performance(_report(spark, folder), DEFAULT_LAST_DAY), "window")


def keyword_bids_from_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The coded pricing run on a 120-day window rebuilt from the daily report."""
    inputs = read_inputs(spark, folder)
    rolling = _stored_window(spark, folder)
    run = pricing.run_pricing(spark, inputs.with_performance(rolling), workspace.run_folder(spark, "pricing"))
    return spark.read.parquet(run.bids)


def tier_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, the coded tier from the delivered file against the tier from the daily-report window."""
    inputs = read_inputs(spark, folder)
    rolling = _stored_window(spark, folder)
    return reports.tier_shift(coded.pricing_facts(inputs), coded.pricing_facts(inputs.with_performance(rolling)))


def daily_report_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the report's arrivals day by day into a keyed table and returns it."""
    table = workspace.run_folder(spark, "daily-report-merged")
    merge.merge_daily_arrivals(spark, _report(spark, folder), table)
    return merge.read_merged(spark, table)



def rollup_delta_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the report's arrival days and updates the rollups by what each day changed."""
    table, target = workspace.run_folder(spark, "daily-report-merged"), workspace.run_folder(spark, "report-rollups")
    merge.merge_daily_arrivals(spark, _report(spark, folder), table, compact_after=False)
    rollup_refresh.refresh_rollups(spark, table, target)
    return rollup_refresh.read_rollups(spark, target)
