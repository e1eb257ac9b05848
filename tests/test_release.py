"""Releases behind the quality gate."""

from __future__ import annotations

import pytest

from riskloom.plans import release


def _scores(spark, pairs):
    return spark.createDataFrame(pairs, "score double, target int")


def test_only_passing_models_go_into_service(spark, tmp_path):
    folder, exported = str(tmp_path / "releases"), []
    good = _scores(spark, [(0.9, 1), (0.8, 1), (0.8, 0), (0.1, 0), (0.0, 0)])  # AUC (2 * 3 - 0.5) / 6
    weak = _scores(spark, [(0.9, 0), (0.5, 1), (0.1, 0)])
    one_class = _scores(spark, [(0.9, 0), (0.1, 0)])
    assert release.in_service(spark, folder) is None
    with pytest.raises(release.ReleaseRejected, match=r"weak.*0\.5.*0\.72"):
        release.release(weak, "weak", folder, lambda: exported.append("weak"))
    assert release.in_service(spark, folder) is None
    release.release(good, "good", folder, lambda: exported.append("good"))
    for name, scored in (("one class", one_class), ("nothing", good.limit(0)), ("weak again", weak)):
        with pytest.raises(release.ReleaseRejected):
            release.release(scored, name, folder, lambda: exported.append("never"))
        assert release.in_service(spark, folder) == "good"
    release.release(weak, "lenient", folder, min_auc=0.5)
    assert exported == ["good"]
    rows = [tuple(r) for r in release.releases(spark, folder).orderBy("release").collect()]
    assert [(r[0], r[1], r[4], r[5]) for r in rows] == [
        (1, "weak", False, None), (2, "good", True, "good"), (3, "one class", False, "good"), (4, "nothing", False, "good"),
        (5, "weak again", False, "good"), (6, "lenient", True, "lenient")]
    assert abs(rows[1][2] - 5.5 / 6) < 1e-12 and rows[2][2] is None and abs(rows[0][3] - 50) < 1e-9


def test_a_failing_export_leaves_the_old_model(spark, tmp_path):
    good = _scores(spark, [(0.9, 1), (0.1, 0)])
    release.release(good, "first", str(tmp_path))

    def broken():
        raise OSError("no space")

    with pytest.raises(OSError):
        release.release(good, "second", str(tmp_path), broken)
    assert release.in_service(spark, str(tmp_path)) == "first"
