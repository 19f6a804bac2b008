"""Properties: numbering equals a brute-force running count; panels sum to the selection."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators import accident_ids
from crashlens.plans import dashboard, reports
from tests.feeds import make_feed


def _brute_force(rows):
    ordered = sorted(rows, key=lambda r: (r["feed_file"], r["row_no"]))
    out, count = {}, 0
    for r in ordered:
        if r["party_seq"] == 1:
            count += 1
        out[(r["feed_file"], r["row_no"])] = count
    return out


feeds = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(1, 4))), min_size=1, max_size=40
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds, block_rows=st.integers(1, 9), parts=st.integers(1, 5))
def test_numbering_equals_running_count(spark, feed, block_rows, parts):
    rows, seen = [], {}
    for name, seq in feed:
        seen[name] = seen.get(name, 0) + 1
        rows.append({"feed_file": name, "row_no": seen[name] * 3, "party_seq": seq})
    df = make_feed(spark, rows).repartition(parts)
    got = accident_ids.assign_accident_id(df, block_rows=block_rows).collect()
    assert {(r.feed_file, r.row_no): r.accident_id for r in got} == _brute_force(rows)
    starts = accident_ids.number_first_parties(df, block_rows=block_rows).collect()
    expected = _brute_force(rows)
    assert sorted(r.accident_id for r in starts) == list(range(1, sum(1 for r in rows if r["party_seq"] == 1) + 1))
    assert all(expected[(r.feed_file, r.row_no)] == r.accident_id for r in starts)


def test_panels_sum_to_selection(spark, data_root):
    folder = os.path.join(data_root, "odd")
    filters = {"month_from": 2, "month_to": 9, "severities": ["A2"]}
    sel = dashboard.filter_accidents(spark, folder, **filters)
    size = sel.count()
    assert dashboard.monthly_counts(spark, folder, **filters).agg(F.sum("n")).first()[0] == size
    valid_hours = sel.filter(F.col("accident_id").isNotNull()).join(
        dashboard.selection(spark, folder, **filters).filter(F.col("hour").between(0, 23)).select("accident_id"),
        "accident_id",
        "left_semi",
    ).count()
    assert dashboard.hourly_counts(spark, folder, **filters).agg(F.sum("n")).first()[0] == valid_hours
    kpi = dashboard.kpi_values(spark, folder, **filters).first()
    assert kpi.n == size
    last = reports.district_stats(spark, folder).collect()[-1]
    assert last.cum_pct == 100.0
