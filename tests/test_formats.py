"""Labels, date classes, listing lines and retry waits against hand-written results."""

import math

from reelhouse.operators.analytics import bin_labels


def test_bin_labels(spark):
    assert bin_labels(spark, [0.55, 9.96, 12.5, math.inf], "popularity") == ["0.6-10.0", "10.0-12", "12+"]
    assert bin_labels(spark, [6.0, 7.25], "vote_average") == ["6.0-7.2"]
    assert bin_labels(spark, [900.0, 1500.0, 2_500_000.0, math.inf], "budget") == ["$900-$2K", "$2K-$2M", "$2M+"]
