"""Property tests: the bucketed snapshot join equals a brute-force lookup on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mobilake.operators.asof import join_in_force

times = st.integers(min_value=0, max_value=20_000)
keys = st.sampled_from(["a", "b", "c", None])


def _brute(records, versions):
    snap_times = sorted({t for t, _, _ in versions})
    out = []
    for rid, t, k in records:
        if k is None or not snap_times:
            continue
        earlier = [s for s in snap_times if s <= t]
        in_force = earlier[-1] if earlier else snap_times[0]
        out += [(rid, label) for s, vk, label in versions if s == in_force and vk == k]
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    versions=st.lists(st.tuples(times, st.sampled_from(["a", "b", "c"]), st.text("xyz", min_size=1, max_size=2)),
                      min_size=1, max_size=8),
    records=st.lists(st.tuples(times, keys), max_size=12),
)
def test_bucketed_lookup_equals_brute_force(spark, versions, records):
    recs = [(i, t, k) for i, (t, k) in enumerate(records)]
    vdf = spark.createDataFrame(versions, "_t long, provider_id string, label string")
    rdf = spark.createDataFrame(recs, "rid int, last_updated long, provider_id string")
    got = sorted((r.rid, r.label) for r in join_in_force(rdf, "last_updated", vdf, "_t", ["provider_id"],
                                                          bucket_seconds=1000).collect())
    assert got == _brute(recs, versions)
