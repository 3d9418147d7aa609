"""Fund and investor analytics over the staged models and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF
from fundlake.functions import as_date
from fundlake.operators.intermediate import latest_rating_per_fund

COMPLETED = "COMPLETED"


def portfolio_valuation(
    stg_holdings: DataFrame,
    investor_accounts: DataFrame,
    stg_funds: DataFrame,
    stg_nav: DataFrame,
    valuation_date="2026-02-01",
) -> DataFrame:
    """Units x the day's NAV, summed per investor and account; holdings reach NAV through their fund."""
    c = F.col
    nav = stg_nav.where(c("nav_date") == as_date(valuation_date)).select(
        c("fund_code").alias("_code"), c("nav").alias("_nav")
    )
    funds = stg_funds.select(c("fund_id").alias("_fid"), c("fund_code").alias("_fcode"))
    ia = investor_accounts.select("account_id", "investor_id", "investor_name", "account_number").alias("ia")
    h = stg_holdings.select(c("account_id").alias("_acc"), c("fund_id").alias("_hf"), "units_held")
    valued = (
        h.join(funds, c("_hf") == c("_fid"), "inner")
        .join(nav, c("_fcode") == c("_code"), "inner")
        .join(ia, c("_acc") == c("ia.account_id"), "inner")
    )
    return valued.groupBy("ia.investor_id", "ia.investor_name", "ia.account_number").agg(
        F.sum(c("units_held") * c("_nav")).alias("portfolio_value"),
        F.count(F.lit(1)).alias("holdings_valued"),
    )


def fund_alpha(stg_nav: DataFrame, stg_funds: DataFrame, stg_market: DataFrame, day="2026-01-30", index="SP500") -> DataFrame:
    """The day's fund NAV change minus the index change, best first; empty without an index change."""
    c = F.col
    d = as_date(day)
    sp = stg_market.where((c("market_date") == d) & (c("index_name") == index) & c("change_percent").isNotNull())
    sp = sp.select(c("change_percent").alias("sp500_change"), c("market_date").alias("_md"))
    nav = stg_nav.where(c("nav_date") == d).select(c("fund_code").alias("_code"), "change_percent", "nav_date")
    f = stg_funds.select("fund_code", "fund_name")
    j = f.join(nav, c("fund_code") == c("_code"), "inner").join(sp, c("nav_date") == c("_md"), "inner")
    return j.select(
        "fund_code",
        "fund_name",
        c("change_percent").alias("fund_change"),
        "sp500_change",
        (c("change_percent") - c("sp500_change")).alias("alpha"),
    ).orderBy(c("alpha").desc(), c("fund_code"))


def top_rated_funds(stg_ratings: DataFrame, stg_metadata: DataFrame) -> DataFrame:
    """Five-star ratings of every report with the fund's category, by category and rank."""
    c = F.col
    r = stg_ratings.where(c("overall_rating") == 5).alias("r")
    m = stg_metadata.select("fund_code", "fund_category").alias("m")
    return (
        r.join(m, c("r.fund_code") == c("m.fund_code"), "inner")
        .select("r.report_date", "r.vendor", "r.fund_code", "r.fund_name", "m.fund_category", "r.category_rank", "r.overall_rating")
        .orderBy(
            c("fund_category").asc_nulls_first(),
            c("category_rank").asc_nulls_last(),
            "report_date",
            "vendor",
            "fund_code",
        )
    )


def risk_adjusted_returns(stg_nav: DataFrame, stg_funds: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Per fund over the last ``days`` days: mean daily change, sample deviation and their ratio."""
    c = F.col
    d = as_date(as_of)
    nav = stg_nav.where((c("nav_date") >= F.date_sub(d, days)) & (c("nav_date") <= d)).select(
        c("fund_code").alias("_code"), c("change_percent").cast("double").alias("chg")
    )
    j = stg_funds.select("fund_code", "fund_name").join(nav, c("fund_code") == c("_code"), "inner")
    agg = j.groupBy("fund_code", "fund_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("chg").alias("avg_change"),
        F.stddev_samp("chg").alias("stddev_change"),
    )
    ratio = F.when(c("stddev_change").isNotNull() & (c("stddev_change") != 0), c("avg_change") / c("stddev_change"))
    return agg.withColumn("risk_adjusted", ratio).orderBy(c("risk_adjusted").desc_nulls_last(), "fund_code")


def trailing_return(stg_nav: DataFrame, days: int = 30) -> DataFrame:
    """NAV change of each fund and day against the latest NAV at least ``days`` days earlier.

    A RANGE frame over the day number ending ``days`` back finds the base row
    in one ordered pass per fund.
    """
    c = F.col
    day_no = F.datediff(c("nav_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("fund_code").orderBy(day_no).rangeBetween(Window.unboundedPreceding, -days)
    base = F.last(F.struct(c("nav_date").alias("d"), c("nav").alias("v"))).over(w)
    rows = stg_nav.select("fund_code", "nav_date", "nav", base.alias("_base"))
    return rows.select(
        "fund_code",
        "nav_date",
        "nav",
        c("_base.d").alias("base_date"),
        c("_base.v").alias("base_nav"),
        ((c("nav").cast("double") / c("_base.v").cast("double") - 1.0) * 100.0).alias("return_pct"),
    )


def aum_trend(stg_nav: DataFrame) -> DataFrame:
    """Total assets across all funds per NAV date."""
    return stg_nav.groupBy("nav_date").agg(
        F.sum("total_assets").alias("total_assets"), F.count(F.lit(1)).alias("fund_count")
    )


def fund_beta_correlation(stg_nav: DataFrame, stg_market: DataFrame, index: str = "SP500") -> DataFrame:
    """Beta and Pearson correlation of each fund's daily change against an index's.

    Computed from sample covariance and variances over complete pairs; null
    with fewer than two pairs or a zero variance.
    """
    c = F.col
    m = stg_market.where((c("index_name") == index) & c("change_percent").isNotNull()).select(
        c("market_date").alias("_d"), c("change_percent").cast("double").alias("x")
    )
    n = stg_nav.where(c("change_percent").isNotNull()).select(
        "fund_code", "nav_date", c("change_percent").cast("double").alias("y")
    )
    pairs = n.join(m, c("nav_date") == c("_d"), "inner")
    agg = pairs.groupBy("fund_code").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("y", "x").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    ok = c("n_pairs") >= 2
    return agg.select(
        "fund_code",
        F.lit(index).alias("index_name"),
        "n_pairs",
        F.when(ok & (c("_vx") > 0), c("_cov") / c("_vx")).alias("beta"),
        F.when(ok & (c("_vx") > 0) & (c("_vy") > 0), c("_cov") / F.sqrt(c("_vx") * c("_vy"))).alias("correlation"),
    )


def fund_screen(
    stg_metadata: DataFrame,
    stg_ratings: DataFrame,
    risk_ratings: list | None = None,
    categories: list | None = None,
    dividend_frequencies: list | None = None,
    min_rating: int | None = 4,
    max_risk_score: int | None = 3,
) -> DataFrame:
    """Funds passing every given criterion, best category rank first; a null fails a criterion."""
    c = F.col
    r = latest_rating_per_fund(stg_ratings).select(
        c("fund_code").alias("_code"), "overall_rating", "category_rank"
    )
    j = stg_metadata.join(r, c("fund_code") == c("_code"), "left")
    cond = F.lit(True)
    if risk_ratings is not None:
        cond = cond & c("risk_rating").isin(list(risk_ratings))
    if categories is not None:
        cond = cond & c("fund_category").isin(list(categories))
    if dividend_frequencies is not None:
        cond = cond & c("dividend_frequency").isin(list(dividend_frequencies))
    if min_rating is not None:
        cond = cond & (c("overall_rating") >= min_rating)
    if max_risk_score is not None:
        cond = cond & (c("risk_score") <= max_risk_score)
    return (
        j.where(F.coalesce(cond, F.lit(False)))
        .select(
            "fund_code",
            "fund_name",
            "fund_category",
            "risk_rating",
            "risk_score",
            "dividend_frequency",
            "overall_rating",
            "category_rank",
        )
        .orderBy(c("category_rank").asc_nulls_last(), "fund_code")
    )


def _amount_bucket(x):
    # Ten buckets per decade above 1; everything at or below 1 (zero and negatives too) is bucket 0.
    return F.when(x <= 1, F.lit(0)).otherwise(F.lit(1) + F.floor(F.log10(x.cast("double")) * 10).cast("int"))


def fund_suitability(stg_accounts: DataFrame, stg_metadata: DataFrame) -> DataFrame:
    """(account, fund) pairs where an active account's balance covers the fund's minimum investment.

    A band join: funds are keyed by a logarithmic bucket of their minimum and
    each account expands to the buckets at or below its balance's, so the join
    is an equi-join on the bucket (distributed, no nested loop) and only the
    boundary bucket needs the exact comparison.
    """
    c = F.col
    accts = stg_accounts.where(c("is_currently_active") & c("total_balance").isNotNull()).select(
        "account_id",
        "total_balance",
        F.explode(F.sequence(F.lit(0), _amount_bucket(c("total_balance")))).alias("_bucket"),
    )
    funds = stg_metadata.where(c("minimum_investment").isNotNull()).select(
        "fund_code", "minimum_investment", _amount_bucket(c("minimum_investment")).alias("_fbucket")
    )
    return (
        accts.join(funds, c("_bucket") == c("_fbucket"), "inner")
        .where(c("total_balance") >= c("minimum_investment"))
        .select("account_id", "fund_code", "total_balance", "minimum_investment")
    )


def product_mix(stg_metadata: DataFrame) -> DataFrame:
    """Number of funds per risk rating and category; nulls form their own groups."""
    return stg_metadata.groupBy("risk_rating", "fund_category").agg(F.countDistinct("fund_code").alias("fund_count"))


# Default benchmark per fund category; categories benchmarked against no equity index get none.
DEFAULT_BENCHMARKS = {
    "Equity": "SP500",
    "Hybrid": "SP500",
    "Index": "SP500",
    "Debt": None,
    "Money_Market": None,
}


def fund_bands(stg_nav: DataFrame, stg_metadata: DataFrame, stg_ratings: DataFrame) -> DataFrame:
    """Fund labels: size, minimum-investment, score and rank bands, and a default benchmark.

    Size uses the fund's latest total assets in millions (Small below 50, Mid
    below 250, Large below 1,000, else Mega). Minimums: Retail below 5,000,
    Premium below 10,000, else Institutional. Scores of the latest rating on
    the 1-to-10 scale: 1-3, 4-6, 7-10 (risk Very Low/Moderate/High, return
    Underperforming/Meeting/Outperforming, expense High fees/Average/Low fees).
    Category rank in quintiles of 20.
    """
    c = F.col
    latest_nav = (
        stg_nav.withColumn("_rn", F.row_number().over(Window.partitionBy("fund_code").orderBy(c("nav_date").desc())))
        .where(c("_rn") == 1)
        .select(c("fund_code").alias("_ncode"), c("total_assets_millions").alias("latest_aum_millions"))
    )
    r = latest_rating_per_fund(stg_ratings).select(
        c("fund_code").alias("_rcode"), "risk_score", "return_score", "expense_score", "category_rank"
    )
    m = stg_metadata.select("fund_code", "fund_name", "fund_category", "minimum_investment")
    j = m.join(latest_nav, c("fund_code") == c("_ncode"), "left").join(r, c("fund_code") == c("_rcode"), "left")

    def three(x, low, mid, high):
        return F.when(x.isNull(), None).when(x <= 3, low).when(x <= 6, mid).otherwise(high)

    bench = F.create_map(*[v for k, b in DEFAULT_BENCHMARKS.items() for v in (F.lit(k), F.lit(b))])
    aum = c("latest_aum_millions")
    return j.select(
        "fund_code",
        "fund_name",
        "fund_category",
        aum.alias("latest_aum_millions"),
        F.when(aum.isNull(), None)
        .when(aum < 50, "Small")
        .when(aum < 250, "Mid")
        .when(aum < 1000, "Large")
        .otherwise("Mega")
        .alias("size_band"),
        "minimum_investment",
        F.when(c("minimum_investment").isNull(), None)
        .when(c("minimum_investment") < 5000, "Retail")
        .when(c("minimum_investment") < 10000, "Premium")
        .otherwise("Institutional")
        .alias("investor_band"),
        three(c("risk_score"), "Very Low", "Moderate", "High").alias("risk_band"),
        three(c("return_score"), "Underperforming", "Meeting Expectations", "Outperforming").alias("return_band"),
        three(c("expense_score"), "High Fees", "Average Fees", "Low Fees").alias("expense_band"),
        F.when(c("category_rank").isNull(), None)
        .when(c("category_rank") <= 20, "Top Quintile")
        .when(c("category_rank") <= 40, "Above Average")
        .when(c("category_rank") <= 60, "Average")
        .when(c("category_rank") <= 80, "Below Average")
        .otherwise("Bottom Quintile")
        .alias("rank_band"),
        F.element_at(bench, F.coalesce(c("fund_category"), F.lit(""))).alias("default_benchmark"),
    )


def star_ratings(stg_ratings: DataFrame, stg_metadata: DataFrame) -> DataFrame:
    """One to five stars per report, vendor and category by percentile of the composite score.

    Cut points 0.10, 0.325, 0.675 and 0.90 give shares of 10, 22.5, 35, 22.5
    and 10 percent.
    """
    c = F.col
    r = stg_ratings.where(c("composite_score").isNotNull()).alias("r")
    m = stg_metadata.select("fund_code", "fund_category").alias("m")
    j = r.join(m, c("r.fund_code") == c("m.fund_code"), "inner").select(
        "r.report_date", "r.vendor", "r.fund_code", "m.fund_category", "r.composite_score"
    )
    w = Window.partitionBy("report_date", "vendor", "fund_category").orderBy("composite_score")
    p = F.percent_rank().over(w)
    rated = j.withColumn("percentile", p)
    stars = (
        F.when(c("percentile") < 0.10, 1)
        .when(c("percentile") < 0.325, 2)
        .when(c("percentile") < 0.675, 3)
        .when(c("percentile") < 0.90, 4)
        .otherwise(5)
    )
    return rated.withColumn("stars", stars)


# Business KPIs --------------------------------------------------------------------------------
def top_investors(segmentation: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` investors with the greatest lifetime net amount (ties: smaller id)."""
    c = F.col
    top = segmentation.orderBy(c("lifetime_value").desc(), c("investor_id")).limit(k)
    w = Window.orderBy(c("lifetime_value").desc(), c("investor_id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "investor_id",
        "investor_name",
        "customer_segment",
        "lifetime_value",
        "total_transactions",
    )


def segment_growth(dim_inv: DataFrame) -> DataFrame:
    """New investors per segment and registration month, with the running total per segment."""
    monthly = dim_inv.groupBy("customer_segment", F.trunc("registration_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_investors")
    )
    w = Window.partitionBy("customer_segment").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_investors", F.sum("new_investors").over(w))


def account_size_by_segment(investor_accounts: DataFrame) -> DataFrame:
    """Account count and balance size per customer segment."""
    return investor_accounts.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("total_balance").alias("total_balance"),
        F.avg(F.col("total_balance").cast("double")).alias("avg_balance"),
        F.max("total_balance").alias("max_balance"),
    )


def new_money_by_fund(transactions: DataFrame, dim_fnd: DataFrame) -> DataFrame:
    """Completed buys minus completed sells per fund and month."""
    c = F.col
    t = transactions.where(c("transaction_status") == COMPLETED)
    f = dim_fnd.select(c("fund_key").alias("_fk"), "fund_code")
    monthly = (
        t.join(f, c("fund_key") == c("_fk"), "inner")
        .groupBy("fund_code", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("buy_amount").alias("buys"), F.sum("sell_amount").alias("sells"))
    )
    return monthly.withColumn("net_new_money", c("buys") - c("sells"))


def fund_flows_by_channel(transactions: DataFrame, dim_fnd: DataFrame) -> DataFrame:
    """Completed buys and sells per fund, month and sales channel, and the money they bring in."""
    c = F.col
    f = dim_fnd.select(c("fund_key").alias("_fk"), "fund_code")
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("decimal(25,2)")
    return (
        transactions.where(c("transaction_status") == COMPLETED)
        .join(f, c("fund_key") == c("_fk"))
        .groupBy("fund_code", F.trunc("transaction_date", "month").alias("month"), "channel")
        .agg(total("buy_amount").alias("buys"), total("sell_amount").alias("sells"))
        .withColumn("net_new_money", c("buys") - c("sells"))
    )


def holdings_drift(current_holdings: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored holdings against the positions rebuilt from the completed ledger, per account and fund.

    Pairs found on either side are returned, those that agree too. A side without a row
    counts as zero units.
    """
    c = F.col
    stored = current_holdings.groupBy("account_id", "fund_id").agg(
        F.sum("units_held").cast("decimal(25,4)").alias("stored_units"), F.max("last_transaction_date").alias("stored_last_date")
    )
    ledger = rebuilt.select(
        c("account_id").alias("_a"),
        c("fund_id").alias("_f"),
        c("units_held").cast("decimal(25,4)").alias("ledger_units"),
        c("last_transaction_date").alias("ledger_last_date"),
    )
    zero = F.lit(0).cast("decimal(25,4)")
    drift = F.coalesce("stored_units", zero) - F.coalesce("ledger_units", zero)
    return stored.join(ledger, c("account_id").eqNullSafe(c("_a")) & c("fund_id").eqNullSafe(c("_f")), "full").select(
        F.coalesce("account_id", "_a").alias("account_id"),
        F.coalesce("fund_id", "_f").alias("fund_id"),
        "stored_units",
        "ledger_units",
        drift.alias("drift_units"),
        (drift == 0).alias("agrees"),
        "stored_last_date",
        "ledger_last_date",
    )


def quarterly_fees(transactions: DataFrame) -> DataFrame:
    """Fees of completed transactions per calendar quarter."""
    c = F.col
    return (
        transactions.where(c("transaction_status") == COMPLETED)
        .groupBy(F.year("transaction_date").alias("year"), F.quarter("transaction_date").alias("quarter"))
        .agg(
            F.sum("fees").alias("total_fees"),
            F.count(F.lit(1)).alias("transactions"),
            F.avg("fee_percentage").alias("avg_fee_pct"),
        )
    )


def buy_sell_timing(transactions: DataFrame, stg_market: DataFrame, index: str = "SP500") -> DataFrame:
    """Completed buys and sells by the index's move on the trade date and by weekday.

    The move is 'Up', 'Down' or 'Flat' by the sign of the index change, and
    'No Market Data' on days without one (weekends and closed days).
    """
    c = F.col
    m = stg_market.where(c("index_name") == index).select(c("market_date").alias("_d"), c("change_percent").alias("_chg"))
    t = transactions.where((c("transaction_status") == COMPLETED) & c("transaction_type").isin("BUY", "SELL"))
    j = t.join(m, c("transaction_date") == c("_d"), "left")
    move = (
        F.when(c("_chg").isNull(), "No Market Data")
        .when(c("_chg") > 0, "Up")
        .when(c("_chg") < 0, "Down")
        .otherwise("Flat")
    )
    return j.groupBy(
        "transaction_type",
        move.alias("market_move"),
        (F.dayofweek("transaction_date") - 1).alias("day_of_week"),
        F.date_format("transaction_date", "EEEE").alias("day_name"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg(c("amount").cast("double")).alias("avg_amount"),
        F.avg(c("_chg").cast("double")).alias("avg_market_change_pct"),
    )


def balance_trend(balances: DataFrame) -> DataFrame:
    """Total closing balance per day with the change on the previous day present.

    The day-over-day change runs over the daily aggregate, one row per
    calendar day, so its single ordered window is bounded by the calendar.
    """
    c = F.col
    daily = balances.groupBy("balance_date").agg(
        F.sum("closing_balance").alias("total_closing"), F.count(F.lit(1)).alias("accounts")
    )
    w = Window.orderBy("balance_date")
    return daily.withColumn("change", c("total_closing") - F.lag("total_closing").over(w))


def holdings_from_transactions(stg_transactions: DataFrame) -> DataFrame:
    """Positions per account and fund rebuilt from the completed ledger.

    Signed units of buys and transfers in minus sells and transfers out, and the
    weighted mean purchase cost of buys with a price. Partial aggregation
    combines rows map-side, so heavily traded accounts do not skew the shuffle.
    """
    c = F.col
    t = c("transaction_type")
    zero = F.lit(0).cast("decimal(15,4)")
    signed = (
        F.when(t.isin("BUY", "TRANSFER_IN"), c("units"))
        .when(t.isin("SELL", "TRANSFER_OUT"), -c("units"))
        .otherwise(zero)
    )
    priced_buy = (t == "BUY") & c("price_per_unit").isNotNull()
    agg = (
        stg_transactions.where((c("transaction_status") == COMPLETED) & c("units").isNotNull())
        .groupBy("account_id", "fund_id")
        .agg(
            F.sum(signed).alias("units_held"),
            F.sum(F.when(priced_buy, c("units") * c("price_per_unit"))).alias("_cost"),
            F.sum(F.when(priced_buy, c("units"))).alias("_units"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )
    return agg.select(
        "account_id",
        "fund_id",
        "units_held",
        F.when(c("_units") != 0, c("_cost").cast("double") / c("_units").cast("double")).alias("average_cost_per_unit"),
        "last_transaction_date",
    )


def rebalance_activity(transactions: DataFrame, dim_inv: DataFrame) -> DataFrame:
    """How often each investor rebalances: days with completed buys and sells across two or more funds.

    A rebalance day of an investor has at least one completed BUY, at least one
    completed SELL and at least two distinct funds among them. Per investor
    with any rebalance day: the number of such days, the first and last, the
    mean days between consecutive ones (null with one day) and the mean number
    of trades on a rebalance day. Both steps are plain grouped aggregates, so
    heavy traders are combined map-side.
    """
    c = F.col
    t = transactions.where((c("transaction_status") == COMPLETED) & c("transaction_type").isin("BUY", "SELL"))
    daily = t.groupBy("investor_key", "transaction_date").agg(
        F.count_if(c("transaction_type") == "BUY").alias("_buys"),
        F.count_if(c("transaction_type") == "SELL").alias("_sells"),
        F.countDistinct("fund_key").alias("_funds"),
        F.count(F.lit(1)).alias("_trades"),
    )
    days = daily.where((c("_buys") > 0) & (c("_sells") > 0) & (c("_funds") >= 2))
    per = days.groupBy("investor_key").agg(
        F.count(F.lit(1)).alias("rebalance_days"),
        F.min("transaction_date").alias("first_rebalance_date"),
        F.max("transaction_date").alias("last_rebalance_date"),
        F.avg("_trades").alias("avg_trades_per_rebalance"),
    )
    gap = F.when(
        c("rebalance_days") > 1,
        F.datediff("last_rebalance_date", "first_rebalance_date").cast("double") / (c("rebalance_days") - 1),
    )
    inv = dim_inv.select(c("investor_key").alias("_k"), "investor_id", "investor_name", "customer_segment")
    return per.join(inv, c("investor_key") == c("_k"), "inner").select(
        "investor_id",
        "investor_name",
        "customer_segment",
        "rebalance_days",
        "first_rebalance_date",
        "last_rebalance_date",
        gap.alias("avg_days_between_rebalances"),
        "avg_trades_per_rebalance",
    )


def transaction_size_profile(transactions: DataFrame) -> DataFrame:
    """Size of completed transactions per month, type and channel: count, mean, spread and extremes.

    Counts, sums and moments only, so every group aggregates map-side and no
    group's values are collected in one place.
    """
    c = F.col
    amount = c("amount").cast("double")
    return (
        transactions.where(c("transaction_status") == COMPLETED)
        .groupBy(F.trunc("transaction_date", "month").alias("month"), "transaction_type", "channel")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total_amount"),
            F.avg(amount).alias("avg_amount"),
            F.stddev_samp(amount).alias("stddev_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
