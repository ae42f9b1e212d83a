"""Cross-asset analytics: returns, market cap shares, a market index and co-movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import correlation, is_positive_finite, slope
from tickflow.functions.times import DAY, HOUR, MINUTE, floor_to, duration_micros
from tickflow.operators.keyed import has_key, joinable
from tickflow.operators.series import (
    Series,
    before,
    slice_with_overlap,
    drop_overlap_rows,
)

# A one-minute return above this absolute value is treated as a bad quote.
MAX_RETURN = 0.1
# Minimum number of overlapping minutes for meaningful pairwise statistics.
MIN_MINUTES = 10

_SLICES_PER_DOUBLING = 4
# Approximate number of assets that one asset is paired with per join key.
PARTNERS_PER_KEY = 256


def minute_returns(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute `ret`, each asset's simple close-to-close return between consecutive minutes.

    `extra_cols` are taken from the previous minute's closing observation. The result has at most
    one row per asset and minute, regardless of tick volume.
    """
    value_cols = ("price", *extra_cols)
    closes = prices.groupBy(
        "id", floor_to("event_time", MINUTE).alias("minute_start")
    ).agg(*(F.max_by(name, "event_time").alias(name) for name in value_cols))
    sliced, window = slice_with_overlap(
        closes, ["id"], "minute_start", DAY, back=MINUTE
    )
    lagged_cols = {
        f"_{name}": F.lag(name).over(window) for name in ("minute_start", *value_cols)
    }
    return (
        drop_overlap_rows(sliced.withColumns(lagged_cols))
        .filter(
            F.unix_micros("minute_start") - F.unix_micros("_minute_start")
            == duration_micros(MINUTE)
        )
        .select(
            "id",
            "minute_start",
            (F.col("price") / F.col("_price") - 1).alias("ret"),
            *(F.col(f"_{name}").alias(name) for name in extra_cols),
        )
    )


def filter_plausible_returns(
    returns: DataFrame, max_return: float = MAX_RETURN
) -> DataFrame:
    """Keep returns whose absolute value is at most `max_return`."""
    return returns.filter(F.abs("ret") <= max_return)


def nullify_implausible_returns(
    returns: DataFrame, max_return: float = MAX_RETURN
) -> DataFrame:
    """Set outlier returns to null, keeping the rows so they can still be counted."""
    return returns.withColumn("ret", F.when(F.abs("ret") <= max_return, F.col("ret")))


def compute_market_cap_shares(observations: DataFrame) -> DataFrame:
    """Compute each asset's hourly share of total market cap, rank and rank change.

    Assets are bucketed by market cap for ranking, so no single task sorts the whole market.
    """
    hourly_caps = (
        observations.filter(is_positive_finite("market_cap"))
        .groupBy(floor_to("event_time", HOUR).alias("hour_start"), "id")
        .agg(F.max_by("market_cap", "event_time").alias("market_cap"))
    )
    cap_bucket = -F.floor(F.log2("market_cap") * _SLICES_PER_DOUBLING)
    series = Series(["hour_start"], [F.desc("market_cap"), "id"], cap_bucket)
    ranked = series.with_carry(
        series.sliced(hourly_caps).withColumn(
            "place", F.row_number().over(series.within_slice)
        ),
        {"n": F.count("*"), "cap": F.sum("market_cap")},
        {
            "n_larger": F.coalesce(
                F.sum("n").over(before(series.across_slices)), F.lit(0)
            ),
            "total_cap": F.sum("cap").over(Window.partitionBy("hour_start")),
        },
    ).select(
        *hourly_caps.columns,
        (F.col("market_cap") / F.col("total_cap")).alias("share"),
        (F.col("n_larger") + F.col("place")).cast("int").alias("rank"),
    )
    sliced, window = slice_with_overlap(
        ranked, ["id"], "hour_start", 30 * DAY, back=HOUR
    )
    previous_rank = F.max("rank").over(
        window.rangeBetween(-duration_micros(HOUR), -duration_micros(HOUR))
    )
    return drop_overlap_rows(
        sliced.withColumn("rank_change", previous_rank - F.col("rank"))
    )


def compute_cap_weighted_index(
    returns: DataFrame, base_level: float = 100
) -> DataFrame:
    """Compute per-minute market growth weighted by `market_cap` and the compounded index level."""
    ret, weight = F.col("ret"), F.col("market_cap")
    minute_stats = (
        returns.filter(is_positive_finite("market_cap"))
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("n_assets"),
            F.count_if(ret > 0).alias("n_up"),
            F.count_if(ret < 0).alias("n_down"),
            (1 + F.sum(ret * weight) / F.sum(weight)).alias("growth"),
        )
    )
    series = Series.over_time([], "minute_start", DAY)
    compounded = series.running_sum(minute_stats, "index_level", F.ln("growth"))
    return compounded.withColumn("index_level", base_level * F.exp("index_level"))


def compute_betas(
    returns: DataFrame, benchmark: str, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute the beta and R-squared of each asset's returns against the benchmark asset."""
    is_benchmark = F.col("id") == benchmark
    benchmark_returns = returns.filter(is_benchmark).select(
        "minute_start", F.col("ret").alias("market")
    )
    return (
        returns.filter(~is_benchmark)
        .join(benchmark_returns, "minute_start")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_minutes"),
            slope("ret", "market").alias("beta"),
            (correlation("ret", "market") ** 2).alias("r_squared"),
        )
        .filter(F.col("n_minutes") >= min_minutes)
    )


def derive_watchlists(ticks: DataFrame) -> DataFrame:
    """Return the distinct non-null `(producer_id, id)` pairs in the ticks."""
    keys = ["producer_id", "id"]
    return ticks.filter(has_key(keys)).select(keys).distinct()


def pair_returns(
    returns: DataFrame, watchlists: DataFrame, min_minutes: int
) -> DataFrame:
    """Return `ret_a` and `ret_b` for each overlapping minute of two assets on the same watchlist.

    Only assets with at least `min_minutes` returns are paired. Pairs are deduplicated across
    watchlists, and returns are joined as one map per hour instead of one row per minute. To avoid
    join skew, an asset that appears in many pairs, such as the flagship asset, is salted across a
    proportional number of shards.
    """
    returns_by_minute = F.map_from_entries(F.collect_list(F.struct("minute", "ret")))
    hourly = (
        returns.withColumn("hour", floor_to("minute_start", HOUR))
        .withColumn("minute", F.unix_seconds("minute_start") - F.unix_seconds("hour"))
        .groupBy("id", "hour")
        .agg(returns_by_minute.alias("returns"))
        .transform(joinable, ["id", "hour"])
    )
    # Join the asset with fewer returns first to avoid replicating all of the flagship asset's
    # hourly rows for every pair it appears in.
    sparse, dense = (
        hourly.select(
            F.col("id").alias(side), "hour", F.col("returns").alias(f"{side}_returns")
        )
        for side in ("sparse", "dense")
    )
    return_counts = hourly.groupBy("id").agg(F.sum(F.size("returns")).alias("n"))
    with_list_size = watchlists.withColumn(
        "list_size", F.count("*").over(Window.partitionBy("producer_id"))
    )
    shard_counts = with_list_size.groupBy("id").agg(
        _shard_count(F.sum("list_size")).alias("n_parts")
    )
    members = with_list_size.join(
        return_counts.filter(F.col("n") >= min_minutes), "id"
    ).join(shard_counts, "id")
    salted_dense = dense.join(shard_counts.toDF("dense", "n_parts"), "dense").select(
        *dense.columns, _explode_shard_ids(F.col("n_parts")).alias("part")
    )
    aligned_returns = (
        _build_watchlist_pairs(members)
        .join(sparse, "sparse")
        .join(salted_dense, ["dense", "hour", "part"])
        .select("*", F.explode("sparse_returns").alias("minute", "sparse_ret"))
        .withColumn("dense_ret", F.try_element_at("dense_returns", F.col("minute")))
        .filter(F.col("dense_ret").isNotNull())
    )
    is_sparse_first = F.col("sparse") < F.col("dense")
    return aligned_returns.select(
        F.least("sparse", "dense").alias("id_a"),
        F.greatest("sparse", "dense").alias("id_b"),
        F.when(is_sparse_first, F.col("sparse_ret"))
        .otherwise(F.col("dense_ret"))
        .alias("ret_a"),
        F.when(is_sparse_first, F.col("dense_ret"))
        .otherwise(F.col("sparse_ret"))
        .alias("ret_b"),
    )


def _build_watchlist_pairs(members: DataFrame) -> DataFrame:
    """Return distinct asset pairs sharing a watchlist; the asset with smaller `n` is `sparse`.

    Large watchlists are sharded to spread the self-join across tasks; small ones are not
    replicated. `part` is the salt for joining the pair to the `dense` asset.
    """
    asset = F.struct("n", "id", "n_parts")
    n_shards = _shard_count(F.col("list_size"))
    asset_shard = F.pmod(F.xxhash64("id"), n_shards)
    all_shards = _explode_shard_ids(n_shards)
    left = members.select(
        "producer_id", asset.alias("left"), asset_shard.alias("shard")
    )
    right = members.select(
        "producer_id", asset.alias("right"), all_shards.alias("shard")
    )
    salt = F.pmod(F.hash("left.id"), F.col("right.n_parts")).alias("part")
    return (
        left.join(right, ["producer_id", "shard"])
        .filter(F.col("left") < F.col("right"))
        .select(
            F.col("left.id").alias("sparse"), F.col("right.id").alias("dense"), salt
        )
        .distinct()
    )


def _shard_count(n_pairs: Column) -> Column:
    return F.ceil(n_pairs / PARTNERS_PER_KEY)


def _explode_shard_ids(n_shards: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_shards - 1))


def compute_correlations(
    returns: DataFrame, watchlists: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute the Pearson correlation of returns for asset pairs that share a watchlist."""
    return (
        pair_returns(returns, watchlists, min_minutes)
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").alias("n_minutes"),
            correlation("ret_a", "ret_b").alias("correlation"),
        )
        .filter(F.col("n_minutes") >= min_minutes)
    )


def find_comovement_links(
    returns: DataFrame,
    watchlists: DataFrame,
    agreement_pct: int = 80,
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Find watchlist pairs whose non-zero returns have at least `agreement_pct` sign agreement."""
    same_sign = (F.col("ret_a") > 0) == (F.col("ret_b") > 0)
    return (
        pair_returns(returns.filter(F.col("ret") != 0), watchlists, min_minutes)
        .groupBy("id_a", "id_b")
        .agg(F.count("*").alias("n"), F.count_if(same_sign).alias("n_agreeing"))
        .filter(F.col("n") >= min_minutes)
        .filter(F.col("n_agreeing") * 100 >= F.col("n") * agreement_pct)
        .select("id_a", "id_b")
    )
