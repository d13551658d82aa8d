"""Test that the comparables search does not shuffle query rows at every tree level."""

import random

from landloom.operators.comparables import comparable_prices
from tests.brute_force import places
from tests.support import assert_same_rows, timestamp_at, frame, collect_plan_metrics

LISTINGS_SCHEMA = "file_name string, saved_at timestamp_ntz, price double, area double, x double, y double"


def test_query_rows_are_shuffled_only_twice_regardless_of_tree_depth(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    listings = [
        (
            f"a_{n}.json",
            timestamp_at(n),
            1000 + n,
            rng.randrange(30, 130),
            *rng.choices(range(9000), k=2),
        )
        for n in range(400)
    ]
    result_df = comparable_prices(frame(spark, LISTINGS_SCHEMA, listings), fanout=4)
    shuffle_row_counts = collect_plan_metrics(
        result_df, "Exchange", "shuffleRecordsWritten"
    )
    assert sum(n_rows > len(listings) for n_rows in shuffle_row_counts) == 2
    assert_same_rows(result_df, places.comparable_prices(listings))
