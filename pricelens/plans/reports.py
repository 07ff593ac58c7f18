"""Reporting jobs over one market's price fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, coverage, intervals, reports
from .context import market_context
from .defaults import DEFAULT_MARKET, HORIZON_WEEKS, REPORT_DATE, SNAPSHOT_DATE, TRAILING_DAYS


def competitor_price_moves(spark: SparkSession, data_dir: str,
                           market: str = DEFAULT_MARKET) -> DataFrame:
    """Every observed change of a competitor's price, old and new."""
    ctx = market_context(spark, data_dir, market)
    return reports.competitor_price_moves(ctx.fact(), ctx.competitors)


def stale_price_age(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                    as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Days since the last real observation per SKU and seller."""
    ctx = market_context(spark, data_dir, market)
    return reports.stale_price_age(ctx.observed(last=as_of), ctx.competitors, as_of, ctx.channels)


def cheapest_seller_daily(spark: SparkSession, data_dir: str,
                          market: str = DEFAULT_MARKET) -> DataFrame:
    """Cheapest competitor per SKU and day, and our rank."""
    ctx = market_context(spark, data_dir, market)
    return reports.cheapest_seller_daily(ctx.fact(), ctx.competitors)


def match_cheapest_margin(spark: SparkSession, data_dir: str,
                          market: str = DEFAULT_MARKET) -> DataFrame:
    """Margin at our price against the margin at the cheapest competitor's."""
    ctx = market_context(spark, data_dir, market)
    return reports.match_cheapest_margin(ctx.fact(), ctx.competitors)


def revenue_at_risk(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Recent revenue of groups undercut on the last run."""
    ctx = market_context(spark, data_dir, market)
    return coverage.revenue_at_risk(ctx.fact(keep_family=True), ctx.staged_sales(), ctx.competitors)


def top_undercut_skus(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                      as_of: dt.date = REPORT_DATE, top: int = 20) -> DataFrame:
    """The most undercut SKUs on their latest scrape day."""
    ctx = market_context(spark, data_dir, market)
    return reports.top_undercut_skus(ctx.fact(keep_family=True), ctx.competitors, as_of, top)


def unscraped_sales_keys(spark: SparkSession, data_dir: str,
                         market: str = DEFAULT_MARKET) -> DataFrame:
    """Sales with no scraped SKU family in the market."""
    ctx = market_context(spark, data_dir, market)
    return coverage.unscraped_sales_keys(ctx.fact(keep_family=True), ctx.staged_sales())


def turnaround_premium(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Fastest-versus-slowest delivery price difference per seller and day."""
    ctx = market_context(spark, data_dir, market)
    return reports.turnaround_premium(ctx.fact(keep_family=True), ctx.market.sellers)


def quantity_price_curve(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                         as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unit price per product, quantity and seller over eight weeks."""
    ctx = market_context(spark, data_dir, market)
    recent = ctx.observed(as_of - dt.timedelta(days=TRAILING_DAYS), as_of)
    return reports.quantity_price_curve(recent, ctx.competitors, as_of, TRAILING_DAYS)


def sellers_per_sku_day(spark: SparkSession, data_dir: str,
                        market: str = DEFAULT_MARKET) -> DataFrame:
    """Competitors really and carried priced per SKU and day."""
    ctx = market_context(spark, data_dir, market)
    return reports.sellers_per_sku_day(ctx.fact(keep_family=True), ctx.competitors)


def negative_margin_skus(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                         as_of: dt.date = REPORT_DATE) -> DataFrame:
    """SKUs priced at or below cost on their latest day, per own channel."""
    ctx = market_context(spark, data_dir, market)
    return reports.negative_margin_skus(ctx.fact(keep_family=True), as_of, ctx.channels)


def competitor_price_dispersion(spark: SparkSession, data_dir: str,
                                market: str = DEFAULT_MARKET) -> DataFrame:
    """Spread of really observed competitor prices per SKU and day."""
    ctx = market_context(spark, data_dir, market)
    return reports.competitor_price_dispersion(ctx.observed(), ctx.competitors)


def coverage_run_delta(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """SKUs seen per competitor on the last run against the previous one."""
    ctx = market_context(spark, data_dir, market)
    return reports.coverage_run_delta(ctx.observed(), ctx.competitors)


def own_channel_gap(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Second own channel against the first, per product and day."""
    return reports.own_channel_gap(market_context(spark, data_dir, market).fact())


def position_share_daily(spark: SparkSession, data_dir: str,
                         market: str = DEFAULT_MARKET) -> DataFrame:
    """Daily mix of positions against each competitor."""
    ctx = market_context(spark, data_dir, market)
    return reports.position_share_daily(ctx.fact(), ctx.competitors)


def price_index_daily(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Mean own-to-competitor price ratio per product, competitor and day."""
    ctx = market_context(spark, data_dir, market)
    return reports.price_index_daily(ctx.fact(), ctx.competitors)


def position_flips(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Days on which our position against a competitor changed."""
    ctx = market_context(spark, data_dir, market)
    return reports.position_flips(ctx.fact(keep_family=True), ctx.competitors)


def weekly_position_rollup(spark: SparkSession, data_dir: str,
                           market: str = DEFAULT_MARKET) -> DataFrame:
    """Weekly position counts per product, channel and competitor."""
    ctx = market_context(spark, data_dir, market)
    return reports.weekly_position_rollup(ctx.fact(), ctx.competitors, ctx.channels)


def coverage_trend_weekly(spark: SparkSession, data_dir: str,
                          market: str = DEFAULT_MARKET) -> DataFrame:
    """Weekly distinct SKUs really observed per competitor."""
    ctx = market_context(spark, data_dir, market)
    return reports.coverage_trend_weekly(ctx.observed(), ctx.competitors)


def own_price_intervals(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Validity intervals of our own prices per SKU and channel."""
    ctx = market_context(spark, data_dir, market)
    return intervals.price_intervals(ctx.fact(keep_family=True), ctx.channels, ctx.competitors, ctx.channels,
                                     "channel")


def competitor_price_intervals(spark: SparkSession, data_dir: str,
                               market: str = DEFAULT_MARKET) -> DataFrame:
    """Validity intervals of competitors' carried prices per SKU."""
    ctx = market_context(spark, data_dir, market)
    return intervals.price_intervals(ctx.fact(keep_family=True), ctx.competitors, ctx.competitors, ctx.channels,
                                     "competitor")


def price_state_asof(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                     at: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Latest known price per SKU and seller as of a date."""
    ctx = market_context(spark, data_dir, market)
    return reports.price_state_asof(ctx.fact(keep_family=True, last=at), ctx.market.sellers, at)


def competitor_entry_exit(spark: SparkSession, data_dir: str,
                          market: str = DEFAULT_MARKET) -> DataFrame:
    """First and last real sighting of each competitor per product."""
    ctx = market_context(spark, data_dir, market)
    return reports.competitor_entry_exit(ctx.observed(), ctx.competitors)


def duplicate_pricing_keys(spark: SparkSession, data_dir: str,
                           market: str = DEFAULT_MARKET) -> DataFrame:
    """Fact keys carried by several attribute sets."""
    return reports.duplicate_pricing_keys(market_context(spark, data_dir, market).fact(keep_family=True))


def price_outliers(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Staged competitor prices far from the row's other prices."""
    ctx = market_context(spark, data_dir, market)
    return reports.price_outliers(ctx.staged(), ctx.competitors)


def coverage_summary_frame(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                           as_of: dt.date = REPORT_DATE) -> DataFrame:
    ctx = market_context(spark, data_dir, market)
    return coverage.coverage_summary(ctx.observed(), ctx.staged_sales(), ctx.competitors, as_of,
                                     HORIZON_WEEKS)


def sales_attribution(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Recent sales attached to the market's scraped SKU families."""
    ctx = market_context(spark, data_dir, market)
    return coverage.attribute_sales(ctx.fact(keep_family=True), ctx.staged_sales())


def approx_coverage_trailing(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                             as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Sketch-based coverage per group, seller and horizon."""
    ctx = market_context(spark, data_dir, market)
    return approx.approx_coverage(ctx.observed(), ctx.competitors, as_of, HORIZON_WEEKS)


def approx_price_quantiles(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                           as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Approximate price percentiles per product and seller over eight weeks."""
    ctx = market_context(spark, data_dir, market)
    recent = ctx.observed(as_of - dt.timedelta(days=TRAILING_DAYS), as_of)
    return approx.approx_price_quantiles(recent, ctx.competitors, ctx.channels, as_of, TRAILING_DAYS)
