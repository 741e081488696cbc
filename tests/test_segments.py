import math
import os

import pytest

from cartpulse.plans import rootcause

from .helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_changes_and_their_chance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = rootcause.conversion_drop_segments(spark, data_dir).persist()
    assert_matches_sql(found.drop("change", "p_value", "adjusted_p"), data_dir, rootcause.CONVERSION_DROP_RATES_SQL)
    rows = found.collect()
    for r in rows:
        share = (r.pre_users * r.pre_conversion + r.post_users * r.post_conversion) / (r.pre_users + r.post_users)
        z = r.change / math.sqrt(share * (1 - share) * (1 / r.pre_users + 1 / r.post_users)) if 0 < share < 1 else 0
        assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-9)
        limits = [len(rows) * x.p_value / sum(y.p_value <= x.p_value for y in rows) for x in rows if x.p_value >= r.p_value]
        assert r.adjusted_p == pytest.approx(min(limits))
