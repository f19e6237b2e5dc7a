"""Sainte-Laguë apportionment for any number of parties and seats, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from fangrid.operators.ordered import OrderedGroups


def apportion_sainte_lague(
    parties: DataFrame, group_keys: Sequence[str], party_key: str
) -> DataFrame:
    """Add a `seats` column with each party's allocation within its group. `group_keys` columns must not be null.

    Each row must have positive `votes` and the group totals `house_votes`, `house_parties` and `house_seats`. Seats go
    to the highest quotients of votes divided by 1, 3, 5 and so on, with ties broken by ascending `party_key`.

    The allocation equals each party's rounded share of some adjusted seat total. Rounding changes the sum by at most
    half a seat per party, which bounds that total. Only candidate seats within the bounds are generated and ranked:
    about two per party.
    """
    vote_share = col("votes") / col("house_votes")
    margin = col("house_parties") / 2 + 1
    min_seats = greatest(
        floor(vote_share * (col("house_seats") - margin) + 0.5), lit(0)
    )
    max_seats = floor(vote_share * (col("house_seats") + margin) + 0.5)
    candidates = parties.withColumn("certain", min_seats).withColumn(
        "held", explode(sequence("certain", max_seats))
    )
    candidates = candidates.withColumn(
        "inverse_quotient", (2 * col("held") + 1) / col("votes")
    )

    guaranteed_seats = when(col("held") == col("certain"), col("certain")).otherwise(0)
    ranked = OrderedGroups.of(
        candidates, group_keys, ["inverse_quotient", party_key, "held"]
    )
    ranked = ranked.running_sum("place", lit(1)).total("given", guaranteed_seats).rows
    is_allocated = col("given") + col("place") <= col("house_seats")
    return ranked.groupBy(*parties.columns).agg(
        (F.max("certain") + count_if(is_allocated)).alias("seats")
    )
