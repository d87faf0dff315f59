"""Jobs over whole feeds deal their work out by rows, and leave the session's settings alone."""

from __future__ import annotations

import pytest

from matchfold import jobs
from matchfold.plans import fold as fold_plan
from matchfold.plans import sizing

SETTINGS = (sizing.PARTITIONS, sizing.MERGED_SIZE, sizing.SCANNED_SIZE)


@pytest.fixture
def partitions_of_folds(spark, monkeypatch):
    """The number of shuffle partitions at every fold, with 50 rows a task."""
    seen, fold = [], fold_plan.fold

    def noted(*args, **options):
        seen.append(int(spark.conf.get(sizing.PARTITIONS)))
        return fold(*args, **options)

    monkeypatch.setattr(fold_plan, "fold", noted)
    monkeypatch.setattr(sizing, "ROWS_A_TASK", 50)
    return seen


@pytest.mark.parametrize("name", ["head_to_head", "rebuild_head_to_head_from_empty", "snapshot_changes", "handle_notification_batch"])
def test_more_rows_get_more_partitions(spark, sf001, partitions_of_folds, name):
    before = [spark.conf.get(s) for s in SETTINGS]
    lake = jobs.Lake(spark, sf001)
    rows = lake.bets.count() + lake.ticks.count() + lake.matches.count()
    getattr(jobs, name)(spark, sf001)
    assert partitions_of_folds == [-(-rows // 50)]
    assert [spark.conf.get(s) for s in SETTINGS] == before


def test_settings_are_set_back_after_a_failure(spark):
    before = [spark.conf.get(s) for s in SETTINGS]
    with pytest.raises(ValueError), sizing.dealt_by_rows(spark.range(10)):
        raise ValueError
    assert [spark.conf.get(s) for s in SETTINGS] == before
