"""How a week's ad budget is best split over the campaigns that run."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A campaign whose spend wins fewer customers per unit of its logarithm takes no part.
LEAST_RESPONSE = 0.01


def best_split(total: float, response: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Spend per campaign that wins the most customers at ``response`` x ln(spend).

    At the best split the next dollar wins as much in every campaign that is
    not at a limit: spends are ``response`` times one common level, cut to the
    limits.  Their sum is linear between the levels at which a campaign meets
    a limit, so the level for ``total`` is found exactly.
    """
    at = lambda level: np.clip(level * response, lowest, highest)
    levels = np.unique(np.concatenate([lowest / response, highest / response]))
    k = bisect_left(levels, total, key=lambda level: at(level).sum())
    if k == 0:
        return at(levels[0])
    if k == len(levels):
        return at(levels[-1])
    low, high = at(levels[k - 1]), at(levels[k])
    return low + (high - low) * ((total - low.sum()) / (high.sum() - low.sum()))


def _split_week(week: pd.DataFrame) -> pd.DataFrame:
    spend = week["ad_spend"].astype(float).to_numpy()
    takes_part = week["slope"].notna().to_numpy()
    part = week[takes_part]
    best = spend.copy()
    if len(part):
        best[takes_part] = best_split(spend[takes_part].sum(), *(part[c].to_numpy(float) for c in ("slope", "lowest", "highest")))
    customers = lambda x: week["base"] + week["slope"] * np.log(x)
    return week[["week_start", "campaign_id", "ad_spend"]].assign(best_spend=best, expected_customers=customers(spend), best_customers=customers(best))


def reallocate_ad_spend(weekly: DataFrame) -> DataFrame:
    """Each week's spend per campaign, and how it should have been split.

    ``weekly`` holds spend and new customers per campaign and week.  A
    campaign's customers are fitted to the logarithm of its spend over all its
    weeks.  Campaigns that respond share their joint budget anew within the
    lowest and highest weekly spend each has had; the others keep theirs and
    have no expected customers.
    """
    spent = weekly.where("ad_spend > 0").select("week_start", "campaign_id", "ad_spend", "new_customers")
    log, spend = F.ln(F.col("ad_spend").cast("double")), F.col("ad_spend").cast("double")
    fits = spent.groupBy("campaign_id").agg(
        F.regr_slope("new_customers", log).alias("slope"), F.regr_intercept("new_customers", log).alias("base"),
        F.min(spend).alias("lowest"), F.max(spend).alias("highest"),
    ).where((F.col("lowest") < F.col("highest")) & (F.col("slope") > LEAST_RESPONSE))
    schema = "week_start date, campaign_id string, ad_spend decimal(22,2), best_spend double, expected_customers double, best_customers double"
    return spent.join(fits, "campaign_id", "left").groupBy("week_start").applyInPandas(_split_week, schema)
