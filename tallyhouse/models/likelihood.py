"""The numerical search behind the redemption model. It runs inside tasks, on a small histogram."""

import numpy as np
import pandas as pd

# The ranges in which finance accepts the two forecast assumptions.
REDEEM_RATE_RANGE = (0.30, 0.95)
DAYS_TO_REDEEM_RANGE = (3.0, 60.0)

GRID_POINTS = 49
REFINEMENTS = 5
BISECTIONS = 40


def maximize_likelihood(histogram: pd.DataFrame) -> pd.DataFrame:
    """The best rate and mean wait for one ``kind``'s bins of ``awards`` and their total ``days``.

    For a given mean wait the log-likelihood is concave in the rate, so bisection finds the best
    rate. The mean wait is searched on a grid that closes in on its best point.
    """
    is_open = histogram["is_open"]
    redeemed = histogram["awards"][~is_open].sum()
    waited = histogram["days"][~is_open].sum()
    bins = histogram[is_open].sort_values("bin")
    counts = bins["awards"].to_numpy(float)
    ages = (bins["days"] / bins["awards"]).to_numpy()

    shortest, longest = DAYS_TO_REDEEM_RANGE
    for _ in range(REFINEMENTS):
        waits = np.geomspace(shortest, longest, GRID_POINTS)
        due = -np.expm1(-ages / waits[:, None])
        low, high = (np.full(GRID_POINTS, bound) for bound in REDEEM_RATE_RANGE)
        for _ in range(BISECTIONS):
            rates = (low + high) / 2
            is_rising = redeemed / rates > (due / (1 - rates[:, None] * due)) @ counts
            low = np.where(is_rising, rates, low)
            high = np.where(is_rising, high, rates)
        fit = (
            redeemed * np.log(rates / waits)
            - waited / waits
            + np.log1p(-rates[:, None] * due) @ counts
        )
        best = int(fit.argmax())
        shortest = waits[max(best - 1, 0)]
        longest = waits[min(best + 1, GRID_POINTS - 1)]

    wait = np.clip(waits[best], *DAYS_TO_REDEEM_RANGE)
    return (
        histogram[["kind"]]
        .head(1)
        .assign(redeem_rate=rates[best], avg_days_to_redeem=wait)
    )
