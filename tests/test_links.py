"""Links by common artists on made-up releases."""

from itertools import combinations

import pytest

from platterflow.plans import links


def test_unlinked_editions(spark):
    releases = spark.createDataFrame(
        [(1, " Blue\u00a0 Train ", 0), (2, "blue train", 9), (3, "BLUE TRAIN", 9), (4, "Blue Train", 8), (5, None, 0), (6, " ", 0), (7, "", 9),
         (8, "blue train", None), (9, "Blue Train", 0)],
        "id long, title string, master_id long",
    )
    credits = spark.createDataFrame(
        [(1, 50, 0), (1, 50, 0), (2, 50, 0), (3, 50, 0), (3, 51, 0), (4, 52, 0), (5, 50, 0), (6, 50, 0), (7, 50, 0), (8, 50, 0), (9, 50, 0), (9, 51, 0),
         (9, 52, 1), (4, 194, 0), (1, 194, 0), (1, None, 0)],
        "release_id long, artist_id long, extra long",
    )
    got = links.unlinked_editions(releases, credits).collect()
    assert sorted(tuple(row) for row in got) == [(1, 9, 2), (9, 9, 2)]


@pytest.mark.parametrize("block_artists", [1000, 3])
def test_pairs_of_a_large_release(spark, block_artists):
    releases = spark.createDataFrame([(1, "1999", 0), (2, "2000", 5), (3, "1990", 5)], "id long, released string, master_id long")
    rows = [(1, a) for a in range(20)] + [(2, 1), (2, 99), (3, 4), (3, 7), (3, 7), (3, None)]
    got = links.artist_credit_pairs(releases, spark.createDataFrame(rows, "release_id long, artist_id long"), block_artists).collect()
    want = {pair: 2 if pair == (4, 7) else 1 for pair in combinations(range(20), 2)}
    assert {(row.artist_a, row.artist_b): row.releases for row in got} == want and len(got) == len(want)
